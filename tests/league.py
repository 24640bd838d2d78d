"""Test feeds for a small league. All clubs, players and malformed values are synthetic.

Besides common data quality issues, it covers edge cases that are rare in real feeds: a suspended game resumed before
the clubs' next game, a game with inconsistent season values, chained aliases, two clubs sharing a code, and an off day
near the end of the date range.
"""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from quickhook.models.inputs import CHANGE_FORMULA, WIN_FORMULA
from quickhook.sources.schemas import FEED_SCHEMAS

LAST_DAY = date(2023, 7, 2)
DAY_OFF = date(2023, 7, 1)

# Placeholder ID for pitchers without an ID of their own. It appears on every pitching staff.
SHARED_ID = 2**40

CLUBS = ("ANT", "BEE", "cow", "ÉLK")
ALIASES = {"AN": "ANT", "COW": "cow", "BE": "BEE", "B": "BE"}
CLUB_CODE_VARIANTS = {
    "ANT": ("ANT", "AN"),
    "BEE": ("BEE", "BE"),
    "cow": ("cow", "COW"),
    "ÉLK": ("ÉLK",),
}

GAME_DAYS = [
    *(date(2019, 3, day) for day in (19, 20)),
    *(
        date(2020, month, day)
        for month, day in ((7, 25), (7, 26), (7, 28), (11, 3), (11, 4))
    ),
    *(date(2021, 6, day) for day in (1, 2, 4, 9)),
    *(date(2022, 12, day) for day in (29, 31)),
    *(
        date(2023, month, day)
        for month, day in ((1, 2), (4, 12), (6, 22), (6, 23), (6, 24), (6, 29), (6, 30))
    ),
    LAST_DAY,
]
GAMES_PER_MATCHUP = {
    date(2020, 7, 26): 2,
    date(2021, 6, 4): 3,
    date(2023, 6, 23): 2,
    date(2023, 6, 29): 3,
    LAST_DAY: 2,
}
RESUMPTION_DATES = {
    date(2020, 7, 25): date(2020, 7, 27),
    date(2023, 6, 24): date(2023, 6, 25),
}
MISSING_VALUE_DATES = {date(2021, 6, 9), date(2023, 4, 12)}
UNKNOWN_HANDEDNESS_CLUB_DAY = ("cow", date(2023, 6, 29))
MIXED_SEASONS_DATE = date(2023, 1, 2)

EDGE_CASE_STRINGS = (
    None,
    "",
    "NA",
    " pad ",
    'say "hi", \\ twice\\',
    "line\nfeed",
    "cr\rand\r\nboth",
    '"',
    "#ünï😀",
    "\\N",
)
STATES = [f"{outs}{bases:03b}" for outs in range(3) for bases in range(8)]
CATEGORICAL_LEVELS = {
    "state": STATES,
    "inning": list("23456"),
    "inning_topbot": ["Top"],
    "stand": ["R"],
    "p_throws": ["R"],
}
NUMERIC_RANGES = {
    "score_diff": (-3, 3),
    "platoon": (0, 1),
    "pitcher_woba": (0.3, 0.7),
    "batter_woba": (0.3, 0.7),
    "pitcher_game_woba": (0, 2),
    "woba_diff": (-0.2, 0.2),
    "days_rest": (1, 5),
    "n_games_last_5": (0, 2),
    "n_batters": (1, 9),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_league(output_dir, seed=7):
    """Write all feeds to `output_dir` and return its path as a string."""
    league = _LeagueGenerator(random.Random(seed))
    for feed_name, rows in league.tables.items():
        league.random.shuffle(rows)
        write_feed(rows, feed_name, output_dir / f"{feed_name}.parquet")
    return str(output_dir)


def write_feed(rows, feed_name, path):
    """Write a list of dicts to a Parquet file using the declared schema for `feed_name`."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in FEED_SCHEMAS[feed_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _get_pitching_staff(club, day):
    """Return two starters, then the relievers. The last two are reserved for the last day and pre-suspension innings."""
    first_id = 100 * (CLUBS.index(club) + 1)
    return [
        first_id,
        first_id + 1,
        SHARED_ID,
        *range(first_id + 2, first_id + (8 if day >= date(2023, 6, 23) else 6)),
    ]


class _LeagueGenerator:
    def __init__(self, rng):
        self.random = rng
        self.tables = {name: [] for name in FEED_SCHEMAS}
        self._add_clubs()
        self._add_models()
        game_pk = 0
        for day in GAME_DAYS:
            clubs = self.random.sample(CLUBS, 4)
            for matchup_index, matchup in enumerate((clubs[:2], clubs[2:])):
                n_games = GAMES_PER_MATCHUP.get(day, 1) if matchup_index == 0 else 1
                for game_number in range(1, n_games + 1):
                    game_pk += 1
                    self._add_game(
                        game_pk,
                        day,
                        *matchup,
                        game_number if n_games > 1 else 0,
                        is_odd=matchup_index == 0,
                    )
            if day in RESUMPTION_DATES:
                self._add_game(
                    800 + game_pk,
                    RESUMPTION_DATES[day],
                    *clubs[:2],
                    number=0,
                    is_odd=False,
                )
        self._add(
            "game_schedule",
            900,
            DAY_OFF,
            "Cancelled",
            "ANT club",
            None,
            "BEE club",
            None,
        )
        self._add("game_schedule", 901, LAST_DAY, "Final", "Visitors", 10, None, 0)
        for day in sorted(
            {
                *GAME_DAYS,
                *RESUMPTION_DATES.values(),
                *(LAST_DAY - timedelta(n) for n in range(-1, 30)),
            }
        ):
            if day.year >= 2022:
                self._add_rosters(day)

    def _add(self, feed_name, *values, may_repeat=False):
        n_copies = 2 if may_repeat and self._chance(0.05) else 1
        self.tables[feed_name] += [
            dict(zip(FEED_SCHEMAS[feed_name], values, strict=True))
        ] * n_copies

    def _chance(self, probability):
        return self.random.random() < probability

    def _mostly(self, default, *rare_values, probability=0.04):
        return self.random.choice(rare_values) if self._chance(probability) else default

    def _add_clubs(self):
        for code, canonical in ALIASES.items():
            self._add("team_aliases", code, canonical)
        for team_id, club in enumerate(CLUBS, 1):
            self._add(
                "teams",
                team_id,
                f"{club} club",
                CLUB_CODE_VARIANTS[club][-1],
                103 + team_id % 2,
            )
        self._add("teams", 0, "ANT club", "FARM", None)
        self._add("teams", 5, "BEE club", "ANT", 103)

    def _add_rosters(self, day):
        for team_id, club in enumerate(CLUBS, 1):
            has_positions = (club, day) != ("BEE", date(2023, 6, 22))
            for jersey_number, person_id in enumerate(
                _get_pitching_staff(club, day), 1
            ):
                raw_jersey = self._mostly(
                    self.random.choice(
                        (f"{jersey_number}", f"0{jersey_number}", f" {jersey_number} ")
                    ),
                    None,
                    "",
                    "4",
                )
                name = self._mostly(f"P {person_id}", None)
                self._add(
                    "active_rosters",
                    person_id,
                    name,
                    raw_jersey,
                    team_id,
                    day,
                    may_repeat=True,
                )
                for _ in range(
                    self._mostly(1, 2, probability=0.2) if has_positions else 0
                ):
                    self._add(
                        "roster_positions",
                        self._mostly(f"s{person_id}", None, ""),
                        self._mostly(
                            f"P {person_id}", *EDGE_CASE_STRINGS, probability=0.2
                        ),
                        self._mostly(
                            "SP" if jersey_number <= 2 else "RP",
                            "SP",
                            "RP",
                            "rp",
                            None,
                            probability=0.1,
                        ),
                        self._mostly(
                            str(jersey_number),
                            None,
                            "--",
                            "4a",
                            "+4",
                            "4\n",
                            "\t4",
                            "٤",
                            "0000000004",
                            "4.0",
                            "5",
                        ),
                        self._mostly("R", None, ""),
                        self._mostly(
                            (
                                None
                                if (club, day) == UNKNOWN_HANDEDNESS_CLUB_DAY
                                else "LR"[person_id % 2]
                            ),
                            "",
                            "L",
                            "L",
                            "R",
                        ),
                        self.random.choice(CLUB_CODE_VARIANTS[club]).lower(),
                        day,
                    )
        self._add("active_rosters", 102, "Listed twice", "1", 5, day)
        self._add("active_rosters", 999, "Farmhand", "1", 0, day)

    def _add_game(self, game_pk, day, home, away, number, is_odd):
        game_date = day
        runs = {home: 0, away: 0}
        at_bat = 0
        has_woba = not (is_odd and day in MISSING_VALUE_DATES)
        pitchers = {
            club: self.random.choice(_get_pitching_staff(club, day)[:3])
            for club in runs
        }
        for inning in range(1, self.random.choice((6, 6, 7, 12)) + 1):
            if is_odd and inning == 5:
                game_date = RESUMPTION_DATES.get(day, day)
            for half, fielding, batting in (("Top", home, away), ("Bot", away, home)):
                for outs in sorted(
                    [
                        0,
                        1,
                        2,
                        *self.random.choices(range(3), k=self.random.randrange(3)),
                    ]
                ):
                    at_bat += 1
                    if self._chance(0.12):
                        pitchers[fielding] = self.random.choice(
                            _get_pitching_staff(fielding, day)[2:7]
                        )
                    pitcher = pitchers[fielding]
                    if (day, inning) == (LAST_DAY, 6):
                        pitcher = _get_pitching_staff(fielding, day)[-2]
                    elif is_odd and day in RESUMPTION_DATES and inning == 4:
                        pitcher = _get_pitching_staff(fielding, day)[-1]
                    runs_scored = self._mostly(0, 1, 1, 1, 2, 3, -1, probability=0.15)
                    play = {
                        "game_pk": game_pk,
                        "at_bat_number": at_bat,
                        "game_date": game_date,
                        "game_year": day.year
                        - (is_odd and day == MIXED_SEASONS_DATE and inning % 3 == 0),
                        "pitcher": pitcher,
                        "batter": (
                            100 * CLUBS.index(batting) + self.random.randrange(3)
                            if has_woba
                            else -game_pk
                        ),
                        "home_team": self.random.choice(CLUB_CODE_VARIANTS[home]),
                        "away_team": self.random.choice(CLUB_CODE_VARIANTS[away]),
                        "home_score": runs[home],
                        "away_score": runs[away],
                        "outs_when_up": self._mostly(outs, 3, probability=0.01),
                        "inning": inning,
                        "inning_topbot": self._mostly(half, "top", probability=0.003),
                        "bat_score": runs[batting],
                        "fld_score": runs[fielding],
                        "post_bat_score": runs[batting] + runs_scored,
                    }
                    self._add_pitches(play, has_woba)
                    runs[batting] += max(runs_scored, 0)
        away_code = self._mostly(CLUB_CODE_VARIANTS[away][-1], "B", "ant")
        self._add(
            "game_log",
            day,
            number,
            CLUB_CODE_VARIANTS[home][-1],
            away_code,
            runs[home],
            runs[away],
        )
        result = (
            "Final",
            f"{away} club",
            self._mostly(runs[away], runs[home]),
            f"{home} club",
            runs[home],
        )
        for schedule_date in sorted({day, game_date}):
            self._add("game_schedule", game_pk, schedule_date, *result, may_repeat=True)

    def _add_pitches(self, play, has_woba):
        next_day_start = datetime.combine(
            play["game_date"], datetime.min.time(), UTC
        ) + timedelta(days=1)
        play |= {
            "player_name": self.random.choice(EDGE_CASE_STRINGS),
            "stand": self._mostly(
                self.random.choice("LR"), "?", "it's=a:b", probability=0.01
            ),
            "p_throws": "LR"[play["pitcher"] % 2],
            "posted_at": next_day_start
            + timedelta(
                days=self._mostly(0, 1, 20, probability=0.1) + self.random.random()
            ),
            **{
                base: self._mostly(None, 2**53 + 1, probability=0.25)
                for base in ("on_1b", "on_2b", "on_3b")
            },
        }
        n_pitches = self.random.randrange(1, 4)
        for pitch_number in range(1, n_pitches + 1):
            is_play_end = pitch_number == n_pitches or self._chance(0.02)
            woba_value = self.random.choice(
                (0.0, 0.0, 0.0, 0.7, 0.9, 2.0, self.random.random(), None)
            )
            pitch = play | {
                "pitch_number": pitch_number,
                "events": (
                    self._mostly("single", " ")
                    if is_play_end
                    else self.random.choice((None, ""))
                ),
                "woba_value": (
                    woba_value
                    if has_woba and (is_play_end or self._chance(0.02))
                    else None
                ),
                "release_speed": self._mostly(
                    self.random.uniform(70, 100), None, 1e-300
                ),
                "des": self._mostly(
                    self.random.choice(EDGE_CASE_STRINGS),
                    "long " * 6000,
                    probability=0.002,
                ),
            }
            self._add(
                "pitches", *map(pitch.get, FEED_SCHEMAS["pitches"]), may_repeat=True
            )

    def _add_models(self):
        indicators = [
            f"{feature}={level}"
            for feature, levels in CATEGORICAL_LEVELS.items()
            for level in levels
        ]
        for name, formula in (("win", WIN_FORMULA), ("change", CHANGE_FORMULA)):
            for term in ("intercept", *formula.numbers, *indicators):
                self._add("model_terms", name, term, self.random.gauss(0, 0.3))
        for tree_id in range(1, 6):
            self._add_node(
                tree_id, 1000 * tree_id, 1, depth_left=(0, 3, 5, 8, 8)[tree_id - 1]
            )

    def _add_node(self, tree_id, id_offset, node_index, depth_left):
        node = (id_offset + node_index, tree_id, node_index.bit_length() - 1)
        if depth_left == 0 or (node_index > 3 and self._chance(0.1)):
            self._add(
                "model_trees",
                *node,
                "leaf",
                "",
                0.0,
                [],
                node[0],
                node[0],
                self.random.randint(-300, 500) / 256,
            )
            return
        feature = self.random.choice([*CATEGORICAL_LEVELS, *NUMERIC_RANGES])
        children = (2 * node_index, 2 * node_index + 1)
        if feature in CATEGORICAL_LEVELS:
            split = (
                "level",
                feature,
                0.0,
                self.random.sample(
                    CATEGORICAL_LEVELS[feature],
                    (len(CATEGORICAL_LEVELS[feature]) + 1) // 2,
                ),
            )
        else:
            threshold = self.random.uniform(*NUMERIC_RANGES[feature])
            split = (
                "number",
                feature,
                threshold if "woba" in feature else threshold // 1,
                [],
            )
        self._add(
            "model_trees",
            *node,
            *split,
            *(id_offset + child for child in children),
            99.0,
        )
        for child in children:
            self._add_node(tree_id, id_offset, child, depth_left - 1)
