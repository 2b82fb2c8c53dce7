"""The bitmap test that spares set comparisons never rules out more than it may."""

import numpy as np

from rivulet.llm.jaccard import _parities, least_difference
from rivulet.llm.storage import passing


def test_parities_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for size in (0, 1, 7, 64, 500, 5000):
        for other in (0, 3, size // 2, size, 3 * size):
            common = rng.integers(0, 1 << 63, min(size, other) // 2, np.uint64)
            x, y = (np.unique(np.concatenate([common, rng.integers(0, 1 << 63, n - len(common), np.uint64)])) for n in (size, other))
            least = least_difference(_parities(x), _parities(y))
            assert least <= len(np.setxor1d(x, y))
            assert least == least_difference(_parities(y), _parities(x))
    x = rng.integers(0, 1 << 63, 500, np.uint64)
    assert least_difference(_parities(x), _parities(x[::-1])) == 0
    assert least_difference(_parities(x), _parities(rng.integers(0, 1 << 63, 500, np.uint64))) > 200


def test_passing_tables_are_deleted_at_the_end(spark):
    with passing(spark) as keep:
        table = keep(spark.range(10).repartition(3), "numbers")
        path = table.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert table.count() == 10
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    assert not hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)
