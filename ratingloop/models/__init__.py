"""Rating models, model evaluation and recommendation generation."""
