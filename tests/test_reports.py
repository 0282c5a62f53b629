"""Each ledger report against its reference SQL, on the regular tables and on
the small copy with NULLs, repeated rows and repeated keys."""

import pytest

from kontora.plans import reports as R
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = {
    "monthly_account_flows": (R.monthly_account_flows, R.MONTHLY_ACCOUNT_FLOWS_SQL,
                              "AccountId month_start inflow_count inflow_amount outflow_count outflow_amount "
                              "zero_count null_count"),
    "monthly_flows_by_currency": (R.monthly_flows_by_currency, R.MONTHLY_FLOWS_BY_CURRENCY_SQL,
                                  "CurrencyId month_start code inflow_amount outflow_amount net_amount "
                                  "active_accounts"),
    "monthly_flows_by_region": (R.monthly_flows_by_region, R.MONTHLY_FLOWS_BY_REGION_SQL,
                                "region month_start inflow_count inflow_amount outflow_count outflow_amount "
                                "customers"),
    "atm_share_by_city": (R.atm_share_by_city, R.ATM_SHARE_BY_CITY_SQL,
                          "CityId year outflow_amount atm_outflow_amount atm_share"),
    "employee_portfolio": (R.employee_portfolio, R.EMPLOYEE_PORTFOLIO_SQL,
                           "EmployeeId last_name accounts customers total_balance"),
    "customer_balance_summary": (R.customer_balance_summary, R.CUSTOMER_BALANCE_SUMMARY_SQL,
                                 "CustomerId CurrencyId accounts balance last_activity"),
    "running_daily_balance": (R.running_daily_balance, R.RUNNING_DAILY_BALANCE_SQL,
                              "AccountId TransactionDate day_net balance"),
    "overdraft_breach_days": (R.overdraft_breach_days, R.OVERDRAFT_BREACH_DAYS_SQL,
                              "AccountID TransactionDate balance allowed_overdraft shortfall"),
    "dormant_accounts": (R.dormant_accounts, R.DORMANT_ACCOUNTS_SQL,
                         "AccountID last_transaction_date balance"),
    "weekday_weekend_flows": (R.weekday_weekend_flows, R.WEEKDAY_WEEKEND_FLOWS_SQL,
                              "Year Weekday WeekDayName IsWeekend inflow_count inflow_amount outflow_count "
                              "outflow_amount"),
    "quarterly_rollup": (R.quarterly_rollup, R.QUARTERLY_ROLLUP_SQL,
                         "level year quarter month inflow_amount outflow_amount rows"),
    "weekly_flows_iso": (R.weekly_flows_iso, R.WEEKLY_FLOWS_ISO_SQL,
                         "iso_year iso_week week_start inflow_count inflow_amount outflow_count outflow_amount"),
    "top_outflow_accounts_per_month": (R.top_outflow_accounts_per_month, R.TOP_OUTFLOW_ACCOUNTS_PER_MONTH_SQL,
                                       "month_start rank AccountId outflow_amount"),
    "account_cohort_activity": (R.account_cohort_activity, R.ACCOUNT_COHORT_ACTIVITY_SQL,
                                "cohort_month month_offset cohort_size active_accounts"),
    "month_over_month_balance_change": (R.month_over_month_balance_change,
                                        R.MONTH_OVER_MONTH_BALANCE_CHANGE_SQL,
                                        "AccountId month_start closing_balance prev_month_start "
                                        "prev_closing_balance change"),
    "inactive_customers_with_activity": (R.inactive_customers_with_activity,
                                         R.INACTIVE_CUSTOMERS_WITH_ACTIVITY_SQL,
                                         "CustomerId active_accounts rows_2024 last_transaction_date"),
    "customer_360": (R.customer_360, R.CUSTOMER_360_SQL,
                     "CustomerId city_name is_active accounts first_transaction_date last_transaction_date "
                     "inflow_amount outflow_amount balance"),
    "customer_age_band_flows": (R.customer_age_band_flows, R.CUSTOMER_AGE_BAND_FLOWS_SQL,
                                "band year inflow_amount outflow_amount customers"),
    "daily_cash_position": (R.daily_cash_position, R.DAILY_CASH_POSITION_SQL,
                            "CurrencyId TransactionDate day_net position"),
    "currency_exposure_month_end": (R.currency_exposure_month_end, R.CURRENCY_EXPOSURE_MONTH_END_SQL,
                                    "CurrencyId month_end total_balance accounts_with_balance"),
    "balance_percentiles_by_currency": (R.balance_percentiles_by_currency,
                                        R.BALANCE_PERCENTILES_BY_CURRENCY_SQL,
                                        "CurrencyId month_end accounts p50 p90"),
    "daily_balance_filled": (R.daily_balance_filled, R.DAILY_BALANCE_FILLED_SQL,
                             "AccountID day_date balance active"),
    "location_usage_monthly": (R.location_usage_monthly, R.LOCATION_USAGE_MONTHLY_SQL,
                               "LocationId month_start type_name transactions accounts inflow_amount "
                               "outflow_amount"),
    "teller_activity_monthly": (R.teller_activity_monthly, R.TELLER_ACTIVITY_MONTHLY_SQL,
                                "EmployeeId month_start known transactions accounts cash_in cash_out"),
    "east_west_flows": (R.east_west_flows, R.EAST_WEST_FLOWS_SQL,
                        "side year inflow_amount outflow_amount accounts"),
    "large_transaction_report": (R.large_transaction_report, R.LARGE_TRANSACTION_REPORT_SQL,
                                 "ID AccountId TransactionDate Amount account_number holder_name"),
    "out_of_calendar_transactions": (R.out_of_calendar_transactions, R.OUT_OF_CALENDAR_TRANSACTIONS_SQL,
                                     "ID AccountId TransactionDate Amount LocationId EmployeeId RecordedAt side"),
    "identical_transactions": (R.identical_transactions, R.IDENTICAL_TRANSACTIONS_SQL,
                               "first_id AccountId TransactionDate Amount LocationId EmployeeId id_count"),
    "first_transaction_per_account_month": (R.first_transaction_per_account_month,
                                            R.FIRST_TRANSACTION_PER_ACCOUNT_MONTH_SQL,
                                            "AccountId month_start ID TransactionDate Amount month_rows"),
    "balance_as_of_date": (R.balance_as_of_date, R.BALANCE_AS_OF_DATE_SQL, "AccountID balance"),
    "monthly_flows_pivot": (R.monthly_flows_pivot, R.MONTHLY_FLOWS_PIVOT_SQL,
                            "AccountId year " + " ".join(f"m{m:02d}" for m in range(1, 13)) + " year_net"),
    "account_lifetime": (R.account_lifetime, R.ACCOUNT_LIFETIME_SQL,
                         "AccountID in_first_state in_latest_extract first_date last_date transactions"),
    "atm_outflows_monthly": (R.atm_outflows_monthly, R.ATM_OUTFLOWS_MONTHLY_SQL,
                             "AccountId month_start atm_count atm_amount"),
    "enriched_ledger": (R.enriched_ledger, R.ENRICHED_LEDGER_SQL,
                        "ID AccountId CustomerId CurrencyId EmployeeId TransactionDate Amount TransactionType"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    fn, sql, columns = CASES[name]
    location = sf_dir(scale)
    assert_same(fn(spark, location), duck(location), sql, columns.split())
