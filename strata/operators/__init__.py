"""Generic DataFrame operators: shaping nested records, dedup, joins, numbering, graphs and sketches."""
