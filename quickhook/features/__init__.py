"""Feature engineering: transform raw pitches and rosters into model inputs for training and scoring."""
