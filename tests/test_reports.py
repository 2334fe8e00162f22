"""Reports without exact expected-result SQL, checked against exact counts."""

import os

import pytest

from clickflow.plans import warehouse_reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_user_estimates_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = {r.dt: r.users for r in warehouse_reports.daily_active_users(spark, tables).collect()}
    approx = {r.dt: r.users_estimate for r in warehouse_reports.approx_daily_active_users(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_user_estimates_cover_exactly_the_groups(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = {(r.dt, r.os, r.version): r.user_count
             for r in warehouse_reports.users_by_version_all_days(spark, tables).collect()}
    approx = {(r.dt, r.os, r.version): r.user_estimate
              for r in warehouse_reports.approx_users_by_version_all_days(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (1 if n < 20 else 0.05 * n), key
