"""Trip warehouse: a CSV trip export split into a positional star (one fact, seven per-trip dimensions),
exported table by table, flattened back into an analytics table and queried."""
