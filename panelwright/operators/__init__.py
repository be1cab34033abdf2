"""Generic DataFrame transformations for panel data, parameterized by column name."""
