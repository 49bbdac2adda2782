"""Every query with reference SQL equals DuckDB over the same tables."""

import pytest

from haltline import jobs, reference_sql
from haltline.operators.routing import InvalidCoordinateError
from oracle import diff

NAMES = sorted(reference_sql.all_queries())

# Reports built on the clustered feed: the odd tables hold null coordinates in
# partner channels with several candidates, where clustering must refuse to run.
CLUSTERED = {"cluster_size_distribution", "cluster_summary", "country_feed_counts",
             "integration_feed_counts", "largest_clusters", "threshold_sensitivity",
             "unflagged_clusters", "usage_tie_clusters"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = data_dir / folder if (data_dir / folder).exists() else data_dir.parent / folder
    job = getattr(jobs, name)
    if folder == "odd" and name in CLUSTERED:
        with pytest.raises(InvalidCoordinateError):
            job(spark, str(base)).collect()
        return
    assert diff(job(spark, str(base)), str(base), reference_sql.query(name)) == ""
