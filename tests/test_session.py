"""Session helpers: UTC, fresh run folders under the shared folder, package shipping."""

from __future__ import annotations

from tunestar import session


def test_run_dirs_are_fresh_and_shared(spark):
    session.prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    base = session.shared_dir(spark)
    first, second = session.run_dir(spark, "x"), session.run_dir(spark, "x")
    assert first != second and first.startswith(base) and second.startswith(base)


def test_package_shipped_once_per_application(spark):
    session.ship_package(spark)
    shipped = {k for k in session._SHIPPED if k[0] == spark.sparkContext.applicationId}
    session.ship_package(spark)
    assert {k for k in session._SHIPPED if k[0] == spark.sparkContext.applicationId} == shipped
    assert len(shipped) == 1
