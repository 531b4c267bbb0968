"""Each job compared with its DuckDB reference SQL over the stored tables."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from crawlkit.plans import (
    fetching, fetching_sql,
    
)


def test_crawl_until_done_matches_walk(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(fetching.crawl_until_done(spark, folder),
                     duck(folder, fetching_sql.CRAWL_UNTIL_DONE_SQL))
