"""Models trained on the catalogues: rating prediction, box office regression and name matching."""
