"""Schedule with limited parallelism: a fixed number of teams each serve one city at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from slot_planner.arguments import ColumnNames, require_integer
from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import all_not_null, quote_identifiers
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.density import assign_queue_positions


class Rotation(NamedTuple):
    """Consecutive cities with the same duration (``days``), assigned round-robin to a subset of teams.

    A *ticket* encodes a team and its next available day as ``day * teams + team``, both 0-based.
    """

    days: int
    first_place: int
    end_place: int
    tickets: list[int]


ROTATION_SCHEMA = pa.schema(
    {
        "days": pa.int64(),
        "first_place": pa.int64(),
        "end_place": pa.int64(),
        "tickets": pa.list_(pa.int64()),
    }
)


def team_schedule_report(
    roster: DataFrame,
    teams: int,
    drive: Drive = DEFAULT_DRIVE,
    by: ColumnNames = "city",
) -> DataFrame:
    """Return each city's ``team_no``, ``first_day`` and ``last_day``.

    Cities are assigned largest first to the earliest available team, with ties broken by lowest
    team number. This greedy rule is sequential, but reduces to round-robin for cities of equal
    duration, so only the city count per duration is collected to the driver. N rows have fewer than
    sqrt(2N / capacity) + 1 distinct durations. Each city's team and dates are then derived from its
    queue position.
    """
    require_integer(teams, "teams", minimum=1)
    city_counts = GroupCounts.of(roster, by)
    days = drive.days_needed("population").alias("days")
    duration_counts = (
        city_counts.table.filter(all_not_null(city_counts.by))
        .groupBy(days)
        .count()
        .collect()
    )
    rotations = [
        rotation._asdict()
        for rotation in plan_rotations(sorted(duration_counts, reverse=True), teams)
    ]
    rotation_table = roster.sparkSession.createDataFrame(
        pa.Table.from_pylist(rotations, ROTATION_SCHEMA)
    )

    offset_expr = "(place - first_place)"
    ticket_expr = f"tickets[int({offset_expr} % size(tickets))] + ({offset_expr} div size(tickets)) * days * {teams}"
    return (
        assign_queue_positions(city_counts)
        .select("*", days)
        .join(broadcast(rotation_table), "days")
        .filter("place >= first_place AND place < end_place")
        .withColumn("ticket", expr(ticket_expr))
        .select(
            *quote_identifiers(city_counts.by),
            "population",
            expr(f"int(ticket % {teams}) + 1 AS team_no"),
            drive.date_of_day(expr(f"ticket div {teams}")).alias("first_day"),
            drive.date_of_day(expr(f"ticket div {teams} + days - 1")).alias("last_day"),
        )
    )


def plan_rotations(
    duration_counts: Iterable[tuple[int, int]], teams: int
) -> Iterator[Rotation]:
    """Split a queue, given as ordered (days, city count) pairs, into round-robin rotations.

    A rotation includes the teams that become available before the earliest one finishes its next
    city. It ends when another team can join, so each duration needs at most one rotation per team.
    """
    tickets = list(range(teams))
    position = 0
    for days, num_cities in duration_counts:
        ticket_stride = days * teams
        end_position = position + num_cities
        while position < end_position:
            rotation_tickets = [
                ticket for ticket in tickets if ticket < tickets[0] + ticket_stride
            ]
            busy_tickets = tickets[len(rotation_tickets) :]
            num_assignments = end_position - position
            if busy_tickets:
                num_assignments = min(
                    num_assignments,
                    ((busy_tickets[0] - rotation_tickets[-1]) // ticket_stride + 1)
                    * len(rotation_tickets),
                )
            yield Rotation(
                days,
                position,
                position + num_assignments,
                rotation_tickets[:num_assignments],
            )
            full_rounds, remainder = divmod(num_assignments, len(rotation_tickets))
            tickets = sorted(
                busy_tickets
                + [
                    ticket + (full_rounds + (i < remainder)) * ticket_stride
                    for i, ticket in enumerate(rotation_tickets)
                ]
            )
            position += num_assignments
