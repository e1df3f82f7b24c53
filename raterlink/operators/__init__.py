"""DataFrame-to-DataFrame operators of the recommenders."""
