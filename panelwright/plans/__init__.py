"""Study-specific logic built from the generic operators. Inputs are DataFrames."""
