"""Synthetic sales networks for tests: a small hand-verifiable one, and a randomized one full of edge cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from branchwork.operators.members import PERFORMANCE_NAMES
from branchwork.sources.tables import (
    BRIDGES,
    CALENDAR,
    DESCENDANTS,
    GROUPS,
    HISTORY,
    LEDGER,
    MEMBERS,
    PERFORMANCE,
)

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
PERIODS = [202111, 202112, *range(202201, 202209)]


def make_rows(table, *rows):
    """Convert tuples to dicts keyed by the table's leading columns."""
    return [dict(zip(table.columns, row)) for row in rows]


def make_performance_row(member, status, **overrides):
    renamed = {
        PERFORMANCE_NAMES.get(column, column): value for column, value in member.items()
    }
    return {**renamed, "registro_activo": status, **overrides}


def make_calendar_rows():
    start_dates = [
        date(2021, 11, 1) + timedelta(weeks=4 * index) for index in range(len(PERIODS))
    ]
    periods = [
        (start, start + timedelta(27), period, 4, 2)
        for start, period in zip(start_dates, PERIODS)
    ]
    return make_rows(CALENDAR, *reversed(periods))


def build_small_network():
    """Build a 15-member network in which member 9 is terminated and members 13 to 15 are unplaced.

    1 -+- 2 -+- 3 - 4 - 5 - 6
       |     +- 7 - 8
       |     +- 9 - 10
       +- 11 - 12
    """
    columns = "clave upline brk_sponsor armadoini armadofin armadodeep nivelred plan_nivpag1 p_puntos".split()
    members = [
        dict(zip(columns, row))
        for row in [
            (1, 0, 0, 101, 112, 0, 9, 9, 999),
            (2, 1, 1, 102, 110, 1, 3, 3, 100),
            (3, 2, 2, 103, 106, 2, 2, 1, 50),
            (4, 3, 2, 104, 106, 3, 1, 2, -20),
            (5, 4, 4, 105, 106, 4, 2, 0, 30),
            (6, 5, 4, 106, 106, 5, 2, None, -30),
            (7, 2, 2, 107, 108, 2, 3, 3, 0),
            (8, 7, 7, 108, 108, 3, 0, 0, None),
            (9, 2, 2, 109, 110, 2, 4, 5, 70),
            (10, 9, 9, 110, 110, 3, 2, 1, 10),
            (11, 1, 0, 111, 112, 1, 1, None, 5),
            (12, 11, 11, 112, 112, 2, 1, 4, Decimal("25.50")),
            (13, 3, 3, 0, 0, 0, 2, 2, 15),
            (14, 3, 3, 0, 0, 0, 0, 0, 0),
            (15, 7, 7, 0, 0, 0, 0, 0, 0),
        ]
    ]
    passthrough_columns = (
        "plan_nivpag2",
        "g_puntos",
        "plan_pghasta7",
        "saldo",
        "sj_region",
        "saldo_puntos",
    )
    for member in members:
        member_id = member["clave"]
        member.update(
            {
                column: member_id * factor
                for factor, column in enumerate(passthrough_columns, start=2)
            },
            armadonum=member["armadoini"],
            sj_celula=7 if member_id in (7, 8, 15) else 2,
            baja=int(member_id == 9),
            ingreso=None if member_id == 15 else date(2022, 1, 1),
            periodo=202207 if member_id in (3, 9, 11, 13, 14) else 202201,
        )
    live_rows = [
        make_performance_row(member, 1)
        for member in members
        if member["clave"] not in (1, 9)
    ]
    return {
        MEMBERS: members,
        PERFORMANCE: [*live_rows, make_performance_row(members[2], 2, nivel_ant=2)],
        HISTORY: make_rows(
            HISTORY,
            (2, 3, 202205),
            (2, 4, 202205),
            (2, 2, 202206),
            (2, 3, 202206),
            (2, 9, 202206),
            (7, 8, 202206),
        ),
        LEDGER: make_rows(
            LEDGER,
            (2, 3, 202206, "POUT1"),
            (2, 4, 202206, "POUT1"),
            (2, 4, 202206, "POUT2"),
            (2, 5, 202206, "pout3"),
            (2, 6, 202205, "POUT1"),
            (2, 7, 202206, "OTRO"),
            (11, 12, 202206, "POUT1"),
        ),
        CALENDAR: make_calendar_rows(),
    }


def generate_edge_case_network(seed, size=120):
    """Generate a random network in which every edge case the schemas allow occurs frequently.

    IDs and positions span the full 64-bit range, intervals partially overlap, links form cycles and rows are
    duplicated. The data is skewed so that one member accounts for a third of the rows.
    """
    rng = _RandomDataGenerator(seed, size)
    members = rng.members()
    mutation_rates = {1: 0.15, 2: 0.3, 0: 0.2}
    performance = [
        make_performance_row(
            {
                column: regenerated[column] if rng.random() < rate else original[column]
                for column in original
            },
            status,
        )
        for status, rate in mutation_rates.items()
        for original, regenerated in zip(members, rng.members())
        if rng.random() < 0.9
    ]
    performance += [
        make_performance_row(member, status)
        for status in (3, -1, None)
        for member in rng.sample(members, 5)
    ]
    return {
        MEMBERS: members,
        PERFORMANCE: performance,
        HISTORY: rng.repeat_some([rng.sale() for _ in range(8 * size)]),
        LEDGER: rng.repeat_some([rng.payment() for _ in range(20 * size)]),
        CALENDAR: make_calendar_rows(),
        **{bridge: rng.bridge(bridge, members) for bridge in BRIDGES},
    }


class _RandomDataGenerator(random.Random):
    def __init__(self, seed, size):
        super().__init__(seed)
        self.ids = [
            1,
            2,
            0,
            -7,
            LONG_MIN,
            LONG_MAX,
            *self.sample(range(3, 9 * size), size // 2),
        ]
        self.ids += self.sample(range(2**60, 2**60 + size), size - len(self.ids))
        self.parents = {1: 0}
        for index, member_id in enumerate(self.ids[1:], start=1):
            self.parents[member_id] = self.choice(
                [self.ids[index - 1], self.choice(self.ids[:index])]
            )

    def usually(self, value, *edge_cases):
        return value if self.random() < 0.85 else self.choice([None, *edge_cases])

    def member(self):
        return self.choice([2, self.choice(self.ids), self.choice(self.ids)])

    def link(self, default_id):
        return self.usually(default_id, 0, 999_999, self.member(), self.member())

    def amount(self):
        return self.usually(
            Decimal(self.randrange(-3, 12) * 125) / 100,
            0,
            Decimal("9999999999999999.99"),
        )

    def period(self):
        return self.usually(
            self.choice([202206, self.choice(PERIODS[:-1])]), 202113, -5
        )

    def moment(self):
        offset = timedelta(hours=36 * self.randrange(150), seconds=-self.randrange(2))
        return self.usually(datetime(2021, 12, 1) + offset)

    def repeat_some(self, rows):
        rows = rows + self.choices(rows[: len(rows) // 20], k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def numbering(self):
        numbering_by_id, position = {}, self.choice([-20, 1])

        def visit(member_id, depth):
            nonlocal position
            start = position = position + self.choice(
                [1] * 20 + [17, 5000, 2**33, 2**55]
            )
            for child in (
                child
                for child, parent in self.parents.items()
                if parent == member_id and child != 1
            ):
                visit(child, depth + 1)
            numbering_by_id[member_id] = (start, position, start, depth)

        visit(1, 0)
        return numbering_by_id

    def members(self):
        numbering_by_id = self.numbering()
        rows = []
        for member_id in self.ids:
            *bounds, depth = (
                (0, 0, 0, 0) if self.random() < 0.1 else numbering_by_id[member_id]
            )
            low, high, position = (
                self.usually(
                    bound,
                    LONG_MIN,
                    LONG_MAX,
                    bound + 1,
                    *numbering_by_id[self.choice(self.ids)][:3],
                )
                for bound in bounds
            )
            rows.append(
                {
                    "clave": member_id,
                    "upline": self.link(self.parents[member_id]),
                    "brk_sponsor": self.usually(
                        self.choice([self.parents[member_id], self.member()]),
                        0,
                        member_id,
                    ),
                    "armadoini": low,
                    "armadofin": high,
                    "armadonum": position,
                    "armadodeep": self.usually(depth, -2, 3),
                    **{
                        column: self.usually(self.randrange(4), -1, 99)
                        for column in ("nivelred", "plan_nivpag1")
                    },
                    **{
                        column: self.amount()
                        for column in ("p_puntos", "g_puntos", "saldo")
                    },
                    "sj_celula": self.link(self.choice(self.ids[:6])),
                    "sj_region": self.usually(self.randrange(3)),
                    "baja": self.usually(self.choice([0, 0, 0, 1]), 0, 2),
                    "ingreso": self.usually(date(2020, 2, 29)),
                    "periodo": self.choice([202207, self.period()]),
                }
            )
        return rows

    def sale(self):
        group_id = self.usually(self.choice(self.ids[:4]), *self.sample(self.ids, 3))
        return make_rows(
            HISTORY,
            (group_id, self.member(), self.period(), self.amount(), self.moment()),
        )[0]

    def payment(self):
        seller = earner = self.choice(self.ids)
        for _ in range(self.randrange(5)):
            earner = self.parents[earner]
        # Synthetic edge cases: malformed codes, and remarks that differ only in Unicode normalization or last character.
        malformed_codes = ("", "POUT1 ", "POUT2\n", "PÓUT1", "POUT10")
        code = self.usually(
            self.choice(["POUT1", "Pout2", "pout3", "GRUPO"]), *malformed_codes
        )
        remark = self.usually(
            None, "", "\u00e9", "e\u0301", "x" * 20_000 + self.choice("ab")
        )
        row = (
            self.link(earner),
            self.link(seller),
            self.period(),
            code,
            self.amount(),
            self.moment(),
            remark,
        )
        return make_rows(LEDGER, row)[0]

    def bridge(self, bridge, members):
        allows_invalid_keys = bridge in (GROUPS, DESCENDANTS)
        rows = []
        for member in members:
            for owner in dict.fromkeys(
                [member["sj_celula"], member["brk_sponsor"], member["upline"]]
            ):
                for status in self.sample(
                    [1, 2, self.choice([0, 3, -1, None])], self.randrange(4)
                ):
                    payload = [
                        self.usually(member.get(column, 1), 3)
                        for column in bridge.payload
                    ]
                    if allows_invalid_keys or owner is not None:
                        rows += make_rows(
                            bridge, (owner, member["clave"], *payload, status)
                        )
        return self.repeat_some(rows) if allows_invalid_keys else rows
