"""Generate a small synthetic league with a deliberately high rate of data quality issues.

The data includes interleaved periods, self-substitutions, decreasing scores, a third team in a game, tied fetch
timestamps and malformed response bodies, so a few thousand rows exercise every edge-case rule many times.
"""

import random
from collections.abc import Iterator
from typing import Any

from playframe.sources.requests import ACTIONS, PARTICIPANTS, PROFILES, SEASON_LISTS
from playframe.sources.schemas import (
    GAME_LOG_COLUMNS,
    PARTICIPANT_COLUMNS,
    PLAYER_COLUMNS,
)
from tests.made_up import (
    Row,
    make_action_document,
    fetch_time,
    make_game_request_key,
    make_response,
    make_result_set,
    make_result_set_from_dicts,
)

TEAMS = {
    77_000_000_001: "AAA",
    77_000_000_002: "BBB",
    77_000_000_003: "Ébc",
    77_000_000_004: "ddd",
}
GAME_IDS = [f"{number:03d}" for number in range(40)] + [" 001", "x&y"]
PLAYED_GAME_IDS = GAME_IDS[:10] + GAME_IDS[-2:]

_MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    " null\n",
    "[]",
    "7",
    '{"game":null}',
    '{"resultSets":[]}',
]
_MALFORMED_BODIES += [
    '{"message":"busy"}',
    '{"resultSets":[{"headers":["A"]}]}',
    '{"a":1} and more',
    '{"a":1}{"a":2}',
]
_ACTION_TYPES = [
    "Made Shot",
    "Missed Shot",
    "Rebound",
    "Free Throw",
    "Substitution",
] * 3
_ACTION_TYPES += ["Foul", "Foul", "Violation", "Turnover", "Jump Ball", "Timeout", ""]
_FREE_THROW_SUBTYPES = [
    "Free Throw 1 of 2",
    "Free Throw 2 of 2",
    "Free Throw 1 of 1",
    "Free Throw Technical",
    "12 of 34",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default: Any, *anomalies: Any, rate: float = 0.08) -> Any:
        return self.choice(anomalies) if self.random() < rate else default

    def padded(self, text: str) -> str | None:
        return self.mostly(
            text,
            None,
            f" {text}\t",
            f"\N{NO-BREAK SPACE}{text}\N{EM SPACE}",
            f"{text}\n",
            text.upper(),
        )

    def fetch_hours(self) -> list[int]:
        return self.sample(range(5), self.choice([1, 1, 2, 4]))

    def with_copies(self, rows: list[Row]) -> list[Row]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))


def _get_roster(team_id: int) -> list[int]:
    return [team_id % 10 * 6 + index for index in range(7)]


def _generate_game_feeds(
    rng: _RandomDataGenerator, game_id: str
) -> tuple[list[Row], list[Row]]:
    teams = rng.sample(list(TEAMS)[:: 2 if rng.random() < 0.7 else 1], 2)
    lineups = {team: _get_roster(team)[:5] for team in teams}
    scores = [0, 0]
    actions, participants, action_number = [], [], 0
    participants_fetched_at = fetch_time(rng.choice([0, 30, 168, 168.01, -168]))
    for index in range(rng.choice([2, 150, 200, 250])):
        side = rng.randrange(2)
        action_type = rng.choice(_ACTION_TYPES)
        team, shot_value = teams[side], rng.choice([2, 2, 3])
        players = [*rng.sample(lineups[team], 2), rng.choice(lineups[teams[1 - side]])]
        if action_type == "Substitution":
            players[1] = rng.choice(
                [player for player in _get_roster(team) if player not in lineups[team]]
            )
            lineups[team][lineups[team].index(players[0])] = players[1]
        score_delta = rng.mostly(
            {"Made Shot": shot_value, "Free Throw": 1}.get(action_type, 0),
            -2,
            0,
            2,
            rate=0.04,
        )
        scores[side] += score_delta
        action_number += bool(action_type)
        raw_scores = [
            rng.mostly(rng.padded(str(score)), "n/a", "7*", "", f"+{score}", "9" * 20)
            for score in scores
        ]
        clock = f"PT{11 - index % 50 // 5:02d}M{rng.choice([0, 7, 30.5]):05.2f}S"
        actions.append(
            {
                "game_id": game_id,
                "seq": index + 3 * (index // 20),
                "action_number": rng.mostly(
                    action_number, None, 12345, max(action_number - 3, 0), rate=0.02
                ),
                "clock": rng.mostly(
                    rng.padded(clock), "PT5M3S", "5:30", "", "PT1M1.2.3S", "PT1M.5S"
                ),
                "period": rng.mostly(1 + index // 50, None, 1, rate=0.01),
                "team_id": rng.mostly(team, 0, None, 5),
                "person_id": rng.mostly(players[0], 0, None),
                "action_type": rng.mostly(
                    rng.padded(action_type), "Shot", "Steal", rate=0.02
                ),
                "sub_type": rng.padded(
                    rng.choice(
                        _FREE_THROW_SUBTYPES
                        if action_type == "Free Throw"
                        else ["Layup", "Technical", ""]
                    )
                ),
                "description": rng.padded(
                    rng.choice(["a STEAL", "BLOCKED, no STEAL", "steal", "três", ""])
                ),
                "score_home": raw_scores[0] if score_delta or index == 0 else "",
                "score_away": raw_scores[1] if score_delta or index == 0 else "",
                "x_legacy": rng.choice([0, 0, -1, -20, 40, 139, -220, None]),
                "y_legacy": rng.choice([0, 0, -21, 19, 87, 88, 140, None]),
                "shot_value": rng.mostly(shot_value, 0, None),
            }
        )
        for _ in range(rng.mostly(int(bool(action_type)), 0, 2, rate=0.02)):
            row = {
                "game_id": game_id,
                "seq": len(participants),
                "fetched_at": participants_fetched_at,
            }
            for slot, (player, player_team) in enumerate(
                zip(players, [team, team, teams[1 - side]]), start=1
            ):
                row[f"player{slot}_id"] = rng.mostly(
                    player, 0, None, players[0], rate=0.02
                )
                row[f"player{slot}_team_id"] = rng.mostly(player_team, 0, None)
            participants.append(
                {**row, "eventnum": rng.mostly(action_number, None, rate=0.01)}
            )
    return actions, participants


def _generate_log_rows(rng: _RandomDataGenerator, game_id: str, hour: int) -> list[Row]:
    home, away = rng.mostly(rng.sample(list(TEAMS), 2), [77_000_000_001] * 2)
    results = rng.sample("WL", 2)
    season = rng.choice([1982, 1995, 2023, 2024, 2024])
    game_date = f"2024-11-{rng.randrange(1, 9):02d}"
    rows = []
    for team, separator, opponent, wl in [
        (home, "vs.", away, results[0]),
        (away, "@", home, results[1]),
    ]:
        team_abbr = TEAMS[team]
        opponent_abbr = TEAMS[opponent]
        malformed_matchups = (
            None,
            f"{team_abbr} {separator}",
            f"{team_abbr}  {separator} {opponent_abbr}",
            f" {separator} ",
            f"OLD {separator} {opponent_abbr} (moved)",
        )
        rows.append(
            {
                "game_id": game_id,
                "season_id": rng.mostly(
                    f"2{season}", None, "2XXXX", "", "2-001", "22024\n", "22022"
                ),
                "team_id": rng.mostly(team, None, 5),
                "game_date": rng.mostly(
                    game_date,
                    None,
                    "2023-02-29",
                    "2024-1-5",
                    f"{game_date} ",
                    "0000-01-01",
                    "2024-02-29",
                ),
                "matchup": rng.mostly(
                    f"{team_abbr} {separator} {opponent_abbr}", *malformed_matchups
                ),
                "wl": rng.mostly(wl, None, "w", "W ", "W"),
                "pts": rng.mostly(rng.randrange(60, 90), None),
                "fetched_at": fetch_time(hour),
            }
        )
    return rows


def _generate_player_record(
    rng: _RandomDataGenerator, person_id: int, hour: int
) -> Row:
    defaults = {
        "first_name": f"Añ{person_id}",
        "last_name": "Vale",
        "school": " North",
        "country": "",
        "nba_flag": "Y",
    }
    edge_case_birthdates = (
        None,
        "",
        "1999-02-29T00:00:00",
        "1999-01-01T24:00:00",
        "1999-01-01",
        "2025-01-01T00:00:00",
    )
    return {
        **{
            name: rng.mostly(value, None, "n", rate=0.02)
            for name, value in defaults.items()
        },
        "person_id": person_id,
        "birthdate": rng.mostly(
            f"2000-11-0{1 + person_id % 9}T12:30:00", *edge_case_birthdates, rate=0.15
        ),
        "height": rng.mostly(
            "6-7", None, "", "6", "6-", "-6", "6-1-2", "+6-2", " 6-2", rate=0.2
        ),
        "weight": rng.mostly("215", None, "215.5", " 215", "-3"),
        "position": rng.mostly("Guard-Forward", None, "", "-", "Center"),
        "from_year": rng.mostly(2010 + person_id % 7, None),
        "to_year": rng.mostly(2014, None),
        "draft_year": rng.mostly(
            str(2010 + person_id % 2), None, "Undrafted", "201", "2010\n"
        ),
        "draft_number": "7",
        "fetched_at": fetch_time(hour),
    }


def _generate_result_set(
    rng: _RandomDataGenerator, rows: list[Row], columns: list[str]
) -> str:
    """Build a result set with schema drift: reordered or missing columns, integers as strings and digit strings as numbers."""

    def change_type(value: Any) -> Any:
        if (
            isinstance(value, str)
            and value.isdigit()
            and value[0] != "0"
            and len(value) < 9
        ):
            return int(value)
        return (
            rng.choice([str(value), value + 0.5, True])
            if isinstance(value, int)
            else value
        )

    columns = rng.mostly(columns, columns[::-1], columns[:-2], rate=0.3)
    rows = [
        {
            name: rng.mostly(value, change_type(value), rate=0.02)
            for name, value in row.items()
        }
        for row in rows
    ]
    return make_result_set_from_dicts(rng.mostly(rows, []), columns)


def _generate_season_responses(rng: _RandomDataGenerator) -> Iterator[Row]:
    request_keys = [
        "Season=2024-25",
        "Season=2024",
        "Page=2&Season=1999-00",
        "Season=1982",
        "Season=2024-26",
        "OldSeason=2024",
    ]
    for request_key in request_keys:
        for hour in rng.fetch_hours():
            log_rows = [
                row
                for game_id in rng.sample(GAME_IDS, 12)
                for row in _generate_log_rows(rng, game_id, hour)
            ]
            for row in log_rows:
                row.update(
                    game_id=rng.mostly(row["game_id"], None),
                    fg_pct=rng.choice([1, 0.25]),
                )
            yield make_response(
                SEASON_LISTS,
                request_key,
                _generate_result_set(rng, log_rows, [*GAME_LOG_COLUMNS, "fg_pct"]),
                hour,
            )


def _generate_game_responses(rng: _RandomDataGenerator, game_id: str) -> Iterator[Row]:
    payload_game_id = rng.mostly(game_id, "another")
    actions, participants = _generate_game_feeds(rng, payload_game_id)
    for hour in rng.fetch_hours():
        revised_actions = actions[: rng.randrange(40)] + actions[: rng.randrange(3)]
        yield make_response(
            ACTIONS,
            make_game_request_key(game_id),
            make_action_document(payload_game_id, revised_actions),
            hour,
        )
    for hour in rng.fetch_hours()[rng.randrange(2) :]:
        body = _generate_result_set(
            rng, participants[: rng.randrange(50)], list(PARTICIPANT_COLUMNS)
        )
        yield make_response(PARTICIPANTS, make_game_request_key(game_id), body, hour)


def _generate_profile_responses(
    rng: _RandomDataGenerator, player_id: int
) -> Iterator[Row]:
    for hour in rng.fetch_hours():
        records = [
            _generate_player_record(rng, rng.mostly(player_id, 21), hour)
            for _ in range(rng.mostly(1, 2))
        ]
        yield make_response(
            PROFILES,
            f"PlayerID={player_id}",
            _generate_result_set(rng, records, list(PLAYER_COLUMNS)),
            hour,
        )


def _generate_responses(rng: _RandomDataGenerator) -> list[Row]:
    responses = list(_generate_season_responses(rng))
    responses += [
        row
        for game_id in PLAYED_GAME_IDS
        for row in _generate_game_responses(rng, game_id)
    ]
    responses += [
        row
        for player_id in range(20, 45)
        for row in _generate_profile_responses(rng, player_id)
    ]
    for row in responses:
        row["body"] = rng.mostly(
            row["body"], row["body"][:-9], *_MALFORMED_BODIES, rate=0.25
        )
    return [
        make_response(
            "other/endpoint", "", make_result_set(["HTTPCode-x", "a.b"], [True]), 2.5
        ),
        *responses,
    ]


def _generate_requests(
    rng: _RandomDataGenerator, responses: list[Row]
) -> Iterator[Row]:
    for request_id, response in enumerate(
        rng.choices(responses, k=60) + responses[1:2] * 40
    ):
        params = [
            dict(zip(("name", "value"), pair.split("=")))
            for pair in response["request_key"].split("&")[::-1]
        ]
        yield {
            "request_id": request_id,
            "endpoint": response["endpoint"],
            "params": rng.mostly(
                params,
                None,
                [],
                [*params, {"name": "Page"}, {"value": "2"}, None],
                rate=0.2,
            ),
            "requested_at": fetch_time(rng.randrange(-1, 5)),
        }


def generate_messy_league(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    feeds = [_generate_game_feeds(rng, game_id) for game_id in PLAYED_GAME_IDS]
    responses = _generate_responses(rng)
    logged_game_ids = [game_id for game_id in GAME_IDS[1:] for _ in rng.fetch_hours()]
    player_records = [
        _generate_player_record(rng, person_id, hour)
        for person_id in range(8, 36)
        for hour in rng.fetch_hours()
    ]
    teams = [*list(TEAMS.items())[:3], (9, "NEW")]
    return {
        "responses": rng.with_copies(responses),
        "api_requests": list(_generate_requests(rng, responses)),
        "game_log": rng.with_copies(
            [
                row
                for game_id in logged_game_ids
                for row in _generate_log_rows(rng, game_id, rng.randrange(5))
            ]
        ),
        "play_actions": rng.with_copies(
            [row for actions, _ in feeds[:-1] for row in actions]
        ),
        "play_participants": rng.with_copies(
            [row for _, participants in feeds[1:] for row in participants]
        ),
        "player_records": rng.with_copies(player_records),
        "team_list": [
            {"id": team_id, "abbreviation": abbr, "full_name": abbr * 2}
            for team_id, abbr in teams
        ],
        "player_list": [
            {"id": n, "full_name": f"Player {n % 9}", "is_active": n > 20}
            for n in range(7, 50, 2)
        ],
    }
