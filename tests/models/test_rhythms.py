from operator import itemgetter

import numpy as np
import pytest

from callblotter.models import jobs
from callblotter.sources.versioned import VersionedTable
from tests import plain
from tests.comparison import collect_rows
from tests.samples import call


def test_addresses_are_assigned_to_nearest_stored_centroid(spark, data_dir, output_dir):
    valid_calls = (
        row
        for row in plain.read_archive_calls(data_dir)
        if row["event_time"] and row["address"]
    )
    hourly_counts = {
        address: np.bincount([row["event_time"].hour for row in rows], minlength=24)
        for address, rows in sorted(
            plain.group_by(valid_calls, itemgetter("address")).items()
        )
        if len(rows) >= 10
    }

    rows = sorted(
        collect_rows(jobs.cluster_addresses_by_hour(spark, data_dir, output_dir))
    )

    assert [row[:3] for row in rows] == [
        (address, counts.sum(), counts.argmax())
        for address, counts in hourly_counts.items()
    ]
    profiles = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    cluster_ids = np.array([row[3] for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest_ids = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_ids == cluster_ids).mean() >= 0.95
    stored_rows = sorted(
        collect_rows(VersionedTable(spark, f"{output_dir}/cluster_centres").read())
    )
    assert np.allclose([centroid for _, _, centroid in stored_rows], centroids)


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_each_distinct_profile_gets_a_cluster_regardless_of_frequency(
    spark, folder, profiles
):
    hours = [0] * 500 + list(range(profiles))
    folder.add(
        "service_calls",
        [call(minute=60 * hour, address=str(i)) for i, hour in enumerate(hours)],
    )
    clustered_df = jobs.cluster_addresses_by_hour(spark, folder.path, min_calls=1)
    assert sorted(collect_rows(clustered_df.select("cluster_id").distinct())) == list(
        zip(range(profiles))
    )


def test_raises_when_clustering_does_not_converge(spark, odd_data, monkeypatch):
    monkeypatch.setattr("callblotter.models.rhythms._MAX_ITERATIONS", 1)
    monkeypatch.setattr("callblotter.models.rhythms._MAX_STARTS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        jobs.cluster_addresses_by_hour(spark, odd_data)
