"""Models trained on past submissions to prioritise work and flag misdeclared files."""
