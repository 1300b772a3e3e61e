"""Song recommender: training matrix, factor model, scoring, publishing and evaluation."""
