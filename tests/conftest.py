import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from brimwatch.session import session_builder
from tests.awkward_data import make_edge_case_tables
from tests.support import write_tables

_OUTCOME = pytest.StashKey()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a test marked `side_by_side` concurrently on the first call, reporting each separately.

    A small Spark job barely saturates one core. The cases share their fixtures and must not mutate them.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.obj
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(max_workers=6) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.obj is test_func
            ):
                case.stash[_OUTCOME] = pool.submit(
                    test_func, **(fixtures | case.callspec.params)
                )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a non-UTC time zone with a DST transition in the data, to catch time zone dependence."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet():
    """Return the directory of a realistic dataset with 100 VMs and 50 clusters."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small input tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(fleet, awkward, empty):
    """Return the three dataset directories, keyed by name."""
    return {"fleet": fleet, "awkward": awkward, "empty": empty}


@pytest.fixture
def data(tmp_path_factory):
    """Provide a factory that writes rows as input tables and returns their directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
