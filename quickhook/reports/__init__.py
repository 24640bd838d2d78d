"""Feed audits, model monitoring, and player and game-situation reports."""
