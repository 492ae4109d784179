"""Models trained on commit history, each with an evaluation report."""
