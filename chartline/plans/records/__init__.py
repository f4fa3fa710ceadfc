"""Document transformations: flattening, date parsing, unnesting and restoring nested records."""
