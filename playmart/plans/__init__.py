"""The four profiles composed from operators: relational, warehouse, lake, serving."""
