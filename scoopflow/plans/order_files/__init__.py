"""Parse order files that have a header: rows, quantities, dates, branches and products."""
