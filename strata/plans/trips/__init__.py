"""Trip lakehouse: monthly trip files -> cleaned, zone-enriched silver trips -> a star of one fact and four
dimensions -> reports, with period-by-period loads, a period ledger and publishing to a serving location."""
