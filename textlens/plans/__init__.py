"""Query plans: each function takes the tables folder and returns a DataFrame."""
