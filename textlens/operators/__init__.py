"""Row-level operators over DataFrames: cleaning, features, models, evaluation, explanations."""
