"""Models trained on viewing events.

Each model is fitted after a time-based train/test split, saved to a new directory, and reloaded
for scoring. Evaluation metrics for the test period are logged and stored with the model.
"""
