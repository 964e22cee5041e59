"""Probability of default (PD) models: data splitting, training, comparison and scoring."""
