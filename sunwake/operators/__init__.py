"""DataFrame transformations for cleaning, merging, feature engineering and analysis."""
