"""SQL execution: ad hoc queries, script directories and materialized views."""
