"""Table operators: DataFrame transformations and fitted transformers."""
