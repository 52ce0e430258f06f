"""DataFrame-to-DataFrame operators of the load, rules, fact table and reports."""
