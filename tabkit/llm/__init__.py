"""Text corpus preparation for language models: filtering, deduplication, mixing and encoding.

Operators take DataFrames and select only the columns they need, so extra input columns never
cause name collisions. `tabkit.llm.jobs` applies each operator to the tables in a directory.
Nothing else in tabkit imports this package.
"""
