"""Ratings, predictive models and player representations."""
