"""Test the linking jobs against brute-force pairwise reference implementations."""

import itertools
import re
from collections import Counter
from datetime import timedelta
from operator import itemgetter

from callblotter.linking import jobs
from callblotter.schemas import CRIME_TYPE
from tests import plain
from tests.comparison import assert_same_rows
from tests.samples import call


def pairs_within_groups(rows, key):
    return (
        pair
        for group in plain.group_by(rows, key).values()
        for pair in itertools.combinations(group, 2)
    )


def test_spelling_clusters_match_brute_force(spark, data_dir):
    call_counts = Counter(
        row[CRIME_TYPE]
        for row in plain.read_archive_calls(data_dir)
        if row[CRIME_TYPE] is not None
    )
    normalized = {
        crime_type: re.sub(
            r"[ \t\r\n]+", " ", crime_type.encode().lower().decode()
        ).strip(" ")
        for crime_type in call_counts
    }

    def is_fuzzy_match(left: str, right: str) -> bool:
        return left == right or (
            min(len(left), len(right)) >= 5 and plain.one_edit_apart(left, right)
        )

    clusters = plain.connected_components(
        call_counts,
        (
            (a, b)
            for a, b in itertools.combinations(call_counts, 2)
            if is_fuzzy_match(normalized[a], normalized[b])
        ),
    )
    assert_same_rows(
        jobs.cluster_type_spellings(spark, data_dir),
        [
            (
                crime_type,
                call_counts[crime_type],
                min(cluster, key=lambda name: (-call_counts[name], name)),
                sum(map(call_counts.get, cluster)),
            )
            for crime_type, cluster in clusters.items()
        ],
    )


def test_sites_match_brute_force(spark, data_dir):
    calls_with_address = [
        row for row in plain.read_archive_calls(data_dir) if row["address"]
    ]
    call_counts = Counter(row["address"] for row in calls_with_address)
    aliases = {
        (row["common_location"], row["address"])
        for row in calls_with_address
        if row["common_location"]
    }
    sites = plain.connected_components(
        call_counts,
        ((a[1], b[1]) for a, b in pairs_within_groups(aliases, itemgetter(0))),
    )
    assert_same_rows(
        jobs.group_place_aliases(spark, data_dir),
        [
            (
                address,
                call_counts[address],
                min(site),
                len(site),
                sum(map(call_counts.get, site)),
            )
            for address, site in sites.items()
        ],
    )


def test_incidents_match_brute_force(spark, data_dir):
    calls_with_id = [
        row for row in plain.read_archive_calls(data_dir) if row["crime_id"]
    ]
    linkable_calls = [
        row
        for row in calls_with_id
        if row["event_time"] and row[CRIME_TYPE] is not None
    ]
    edges = [
        (a["crime_id"], b["crime_id"])
        for location_col in ("address", "common_location")
        for a, b in pairs_within_groups(
            filter(itemgetter(location_col), linkable_calls),
            itemgetter(CRIME_TYPE, location_col),
        )
        if abs(a["event_time"] - b["event_time"]) <= timedelta(minutes=30)
    ]
    incidents = plain.connected_components(
        (row["crime_id"] for row in calls_with_id), edges
    )
    assert_same_rows(
        jobs.link_calls_into_incidents(spark, data_dir),
        [
            (crime_id, min(incident), len(incident))
            for crime_id, incident in incidents.items()
        ],
    )


def test_long_alias_chain_resolves_to_one_site(spark, folder):
    chained_calls = [
        call(address=f"{n:04d} Elm St", common_location=f"Gate {n + offset}")
        for n in range(2000)
        for offset in (0, 1)
    ]
    folder.add("service_calls", chained_calls)
    sites_df = jobs.group_place_aliases(spark, folder.path).select(
        "site", "site_addresses", "site_calls"
    )
    assert_same_rows(sites_df, [("0000 Elm St", 2000, 4000)] * 2000)


def test_links_burst_of_calls_without_pairwise_comparison(spark, folder):
    template = call()
    folder.add(
        "service_calls", [template | {"crime_id": str(i)} for i in range(120_000)]
    )
    incidents_df = (
        jobs.link_calls_into_incidents(spark, folder.path)
        .groupBy("incident_id", "incident_calls")
        .count()
    )
    assert_same_rows(incidents_df, [("0", 120_000, 120_000)])
