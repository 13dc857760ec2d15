"""Scan texts for secrets: long tokens and values assigned to a credential's name as candidates, and a random forest that removes the false positives.

The forest sees how a candidate is built (length, changes between kinds of characters, share of ordinary letter
sequences), where it stands (path, neighbouring words) and learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import written
from strata.session import run_dir

#: Tokens of at least 16 characters that keys, hashes and encoded bytes are written with.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"
#: Names that credentials are assigned to, and names of values that look like credentials but are public.
_CREDENTIAL = r"(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|credentials?|auth)"
CREDENTIAL_NAMES = rf"(?i){_CREDENTIAL}(?![A-Za-z])"
PUBLIC_NAMES = r"(?i)(?<![A-Za-z])(commit|sha-?\d*|md5|checksum|digest|uuid|example|sample|dummy)(?![A-Za-z])"
ASSIGNED = r"[=:]\s*[\"']?$"
#: A credential's name with what is assigned to it: all between quotes, or all up to white space or a quote.
ASSIGNMENT = (
    rf"((?i:(?<![\w-])[\w-]{{0,40}}?{_CREDENTIAL})[\"']?\s{{0,4}}[=:]{{1,2}}\s{{0,4}}[\"']?)"
    r"((?<=\")[^\"\n]+|(?<=')[^'\n]+|[^\s\"']+)"
)
#: Frequent letter groups of European languages; ordinary words consist largely of them.
LETTER_GROUPS = (
    r"(?i)(tion|ment|ing|the|and|ent|ion|her|for|ver|sch|ein|ung|ich|que|con|ado|les|des|est|are|ter|ate|all|ist|our|"
    r"th|he|in|er|an|re|on|en|at|es|or|te|ti|ar|st|de|le|nd|se|it|al|ou)"
)
NEAR = 40
_MARK = "\u0001"


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per long token or assigned credential: (doc_id, path, place, secret, before, after).

    ``before`` and ``after`` hold up to 40 characters on either side.
    """
    text = F.translate("text", _MARK, " ")
    parts = F.split(F.regexp_replace(text, f"{ASSIGNMENT}|({CANDIDATE})", f"$1{_MARK}$2$3{_MARK}"), _MARK)
    rows = docs.select("doc_id", F.col(path).cast("string").alias("path"), parts.alias("parts")).where("size(parts) > 1")
    found = F.transform(
        F.sequence(F.lit(1), F.size("parts") - 2, F.lit(2)),
        lambda i: F.struct(
            i.alias("place"),
            F.get("parts", i).alias("secret"),
            F.right(F.get("parts", i - 1), F.lit(NEAR)).alias("before"),
            F.left(F.get("parts", i + 1), F.lit(NEAR)).alias("after"),
        ),
    )
    return rows.select("doc_id", "path", F.inline(found))


def _features() -> dict[str, Column]:
    secret, size = F.col("secret"), F.length("secret")
    share = lambda pattern: F.regexp_count(secret, F.lit(pattern)) / size
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return {
        "length": size.cast("double"),
        "transitions": share(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digits": share("[0-9]"),
        "symbols": share("[+/_=-]"),
        "variety": F.size(F.array_distinct(F.split(secret, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(secret, LETTER_GROUPS, "")) / size,
        "test_path": flag("path", r"(?i)(test|example|sample|fixture|doc)"),
        "credential_near": flag("before", CREDENTIAL_NAMES),
        "public_near": flag("before", PUBLIC_NAMES),
        "assigned": flag("before", ASSIGNED),
        "quoted": flag("after", "^[\"']"),
    }


def plain_findings(found: DataFrame, each: int = 5000) -> DataFrame:
    """Label the findings that need no reviewer, for corpora without reviewed ones.

    A token with digits that is assigned to a credential's name is a secret (1). A token of letters alone that is assigned
    to nothing or stands without quotes, and one named as public, is none (0). At most ``each`` findings of either label are kept, drawn by a hash.
    """
    mixed = F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[A-Za-z]")
    held = F.col("before").rlike(ASSIGNED)
    public = F.col("before").rlike(PUBLIC_NAMES)
    secret = mixed & held & F.col("before").rlike(CREDENTIAL_NAMES) & ~public
    quoted = F.col("after").rlike("^[\"']")
    label = F.when(secret, 1.0).when(public | (~mixed & ~(held & quoted)), 0.0)
    drawn = F.xxhash64("secret", "doc_id", "place")
    labelled = found.withColumn("label", label)
    sample = lambda value: labelled.where(F.col("label") == value).orderBy(drawn, "secret", "doc_id", "place").limit(each)
    return sample(1.0).union(sample(0.0))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel:
    """Fit the forest on labelled findings (path, secret, before, after, label).

    Two made-up findings, one of each label, are always added, so an empty or one-sided table gives a model too.
    """
    names = ["path", "secret", "before", "after", "label"]
    made_up = findings.sparkSession.range(2).select(
        F.lit("").alias("path"),
        F.when(F.col("id") == 0, "a1b2c3d4e5f60718a9b0c1d2e3f40516").otherwise("internationalisation").alias("secret"),
        F.when(F.col("id") == 0, 'token = "').otherwise("the ").alias("before"),
        F.when(F.col("id") == 0, '"').otherwise(" of").alias("after"),
        (1.0 - F.col("id")).alias("label"),
    )
    columns = _features()
    rows = findings.where("label is not null and secret is not null").select(names).union(made_up)
    rows = rows.withColumns(columns).select("label", *columns)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, labelCol="label", featuresCol="features")
    fitted = Pipeline(stages=[VectorAssembler(inputCols=list(columns), outputCol="features"), forest]).fit(rows)
    # a fitted model holds on to its training table, which can't always be sent to tasks; a stored one doesn't
    path = run_dir(findings.sparkSession, "forest")
    fitted.save(path)
    return PipelineModel.load(path)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source", least: float = 0.5) -> DataFrame:
    """List the secrets in whole texts: (doc_id, path, place, secret, before, after, probability), one row for each place.

    ``docs`` needs doc_id, text and the ``path`` column; other columns are ignored. ``findings`` are labelled findings;
    without them the corpus's own plain cases are learned from. Null and empty texts hold no secrets, a null path counts
    as an ordinary one, and repeated documents give repeated rows. An empty table gives an empty result.
    """
    found = written(candidates(docs, path), "candidates")
    model = train_forest(plain_findings(found) if findings is None else findings)
    scored = model.transform(found.withColumns(_features()))
    kept = scored.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= least)
    return kept.select(*found.columns, "probability")


def _without(text: Column, secret: Column, sign: str) -> Column:
    """``text`` with ``sign`` for ``secret``; one shorter than a long token is replaced only where it is no part of a word."""
    quoted = F.concat(F.lit(r"(?<!\w)\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?!\w)"))
    return F.when(F.length(secret) >= 16, F.replace(text, secret, F.lit(sign))).otherwise(F.array_join(F.split(text, quoted), sign))


def redact_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source", sign: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with every secret in their text replaced by ``sign``; n_chars, if there, follows the text.

    Rows that repeat a doc_id share their secrets.
    """
    found = find_secrets(docs, findings, path).groupBy(F.col("doc_id").alias("leaking_id"))
    found = written(found.agg(F.sort_array(F.collect_set(F.struct(F.length("secret"), "secret")), False).alias("_leaked")), "secrets")
    text = F.aggregate("_leaked", F.col("text"), lambda t, s: _without(t, s["secret"], sign))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["leaking_id"]), "left")
    changed = {"text": F.when(F.col("_leaked").isNull(), F.col("text")).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_leaked").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long"))
    return joined.select([changed[c].alias(c) if c in changed else docs[c] for c in docs.columns])


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
