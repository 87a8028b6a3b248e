"""Apply requested deletes, key changes and moves while preserving the store's integrity rules."""
