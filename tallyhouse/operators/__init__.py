"""Table-agnostic DataFrame transformations, parameterised by column name."""
