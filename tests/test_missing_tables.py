"""Jobs go on when one country's or one school table is absent."""

import os
import tempfile

import pytest

from terrasift.plans import layers, school_blocks


def folder_without(source: str, *absent: str) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in absent:
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    return folder


@pytest.mark.parametrize(
    "absent, regions",
    [(["facilities"], {layers.US}), (["public_schools", "private_schools"], {layers.CA}), (["private_schools"], {layers.US, layers.CA}), (["public_schools"], {layers.US, layers.CA})],
)
def test_school_blocks_without_a_table(spark, sf001, absent, regions):
    rows = school_blocks.prepared_job_layer(spark, folder_without(sf001, *absent)).rows
    assert set(rows) == regions


def test_no_country_left(spark, sf001):
    with pytest.raises(school_blocks.NoRegionLayer):
        school_blocks.prepared_job_layer(spark, folder_without(sf001, "facilities", "public_schools", "private_schools"))
