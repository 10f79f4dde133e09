"""DataFrame-to-DataFrame operators over release tables.

Every aggregate groups by ``release`` first, so the same code serves one
release or many. Aggregations run before joins, so joins only ever see one row
per release and key.
"""
