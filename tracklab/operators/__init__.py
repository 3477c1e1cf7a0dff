"""Table operators over the stored entries and features: DataFrame in, DataFrame out."""
