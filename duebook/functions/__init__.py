"""Column expressions: parsing, business rules, masking and ordering."""
