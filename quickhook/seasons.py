"""Default seasons for the jobs."""

CURRENT_SEASON = 2023

# Seasons before the scored one that still count towards a player's form.
WARM_UP_SEASONS = 2

# Models are validated by training on the first and testing on the second, then refitted on both.
TRAINING_SEASONS = (2020, 2021)


def form_seasons_filter(season: int) -> str:
    """Return a SQL predicate for the pitches needed to score `season`, including the warm-up seasons."""
    return f"game_year BETWEEN {season - WARM_UP_SEASONS} AND {season}"
