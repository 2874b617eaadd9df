"""End-to-end jobs over stored tables; each takes (spark, root) plus parameters."""
