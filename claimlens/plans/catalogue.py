"""The catalogue of batch reports, and the SQL that states their results.

``REPORTS`` maps each report name to its function of ``(spark, source)``
with default parameters; :func:`claimlens.plans.jobs.run_report_catalogue`
runs them all.  ``REFERENCE_SQL`` maps a report name to DuckDB SQL over
views named like the tables that returns the same rows, for the reports
whose result SQL can state; the tests compare the two.
"""

from __future__ import annotations

from claimlens.plans import claims, concentration, coprescribing, counties, geography, identities, outliers, quality, segments, subtotals

REPORTS = {
    "top_provider": claims.top_provider,
    "top_provider_details": claims.top_provider_details,
    "top_provider_by_name": claims.top_provider_by_name,
    "top_specialty": claims.top_specialty,
    "top_opioid_specialty": claims.top_opioid_specialty,
    "idle_specialties_having": claims.idle_specialties_having,
    "idle_specialties_except": claims.idle_specialties_except,
    "opioid_share_all": claims.opioid_share_all,
    "opioid_share_active": claims.opioid_share_active,
    "long_acting_opioid_share": claims.long_acting_opioid_share,
    "idle_provider_count": claims.idle_provider_count,
    "costliest_generic": claims.costliest_generic,
    "costliest_generic_per_day": claims.costliest_generic_per_day,
    "generic_cost_report": claims.generic_cost_report,
    "senior_claim_share": claims.senior_claim_share,
    "generic_substitution_savings": claims.generic_substitution_savings,
    "drug_types": claims.drug_types,
    "spend_by_drug_type": claims.spend_by_drug_type,
    "drug_name_duplication": claims.drug_name_duplication,
    "high_volume": claims.high_volume,
    "high_volume_flagged": claims.high_volume_flagged,
    "high_volume_named": claims.high_volume_named,
    "cbsa_count": geography.cbsa_count,
    "largest_cbsa": geography.largest_cbsa,
    "smallest_cbsa": geography.smallest_cbsa,
    "largest_county_outside_cbsa": geography.largest_county_outside_cbsa,
    "high_overdose_rate_counties": geography.high_overdose_rate_counties,
    "high_overdose_count_counties": geography.high_overdose_count_counties,
    "state_population": geography.state_population,
    "county_population_share": geography.county_population_share,
    "cbsa_population_report": geography.cbsa_population_report,
    "cbsa_overdose_rate_by_year": geography.cbsa_overdose_rate_by_year,
    "county_overdose_rate_by_year": geography.county_overdose_rate_by_year,
    "opioid_grid": segments.opioid_grid,
    "opioid_grid_claims": segments.opioid_grid_claims,
    "opioid_grid_filled": segments.opioid_grid_filled,
    "city_specialty_claims_filled": segments.city_specialty_claims_filled,
    "top_generics_family_practice": segments.top_generics_family_practice,
    "top_generics_cardiology": segments.top_generics_cardiology,
    "shared_top_generics": segments.shared_top_generics,
    "top_generics_per_specialty": segments.top_generics_per_specialty,
    "top_providers_nashville": segments.top_providers_nashville,
    "top_providers_memphis": segments.top_providers_memphis,
    "top_providers_by_city": segments.top_providers_by_city,
    "top_providers_by_city_union": segments.top_providers_by_city_union,
    "top_providers_per_specialty": segments.top_providers_per_specialty,
    "antipsychotic_top_providers": segments.antipsychotic_top_providers,
    "specialty_claims": subtotals.specialty_claims,
    "specialty_total_union": subtotals.specialty_total_union,
    "specialty_total_sets": subtotals.specialty_total_sets,
    "specialty_flag_sets": subtotals.specialty_flag_sets,
    "rollup_specialty_flag": subtotals.rollup_specialty_flag,
    "rollup_flag_specialty": subtotals.rollup_flag_specialty,
    "cube_flag_specialty": subtotals.cube_flag_specialty,
    "opioid_claims_long": subtotals.opioid_claims_long,
    "opioid_cost_per_claim_by_city": subtotals.opioid_cost_per_claim_by_city,
    "opioid_pivot": subtotals.opioid_pivot,
    "opioid_pivot_by_generic": subtotals.opioid_pivot_by_generic,
    "opioid_outliers_join": outliers.opioid_outliers_join,
    "opioid_outliers_window": outliers.opioid_outliers_window,
    "provider_opioid_rates": outliers.provider_opioid_rates,
    "specialty_summary": outliers.specialty_summary,
    "above_average_specialties": outliers.above_average_specialties,
    "drug_prescriber_reach": quality.drug_prescriber_reach,
    "prescription_key_duplication": quality.prescription_key_duplication,
    "drug_coprescribing": coprescribing.drug_coprescribing,
    "specialty_core_providers": concentration.specialty_core_providers,
    "unlisted_drug_names": identities.unlisted_drug_names,
    "county_opioids_and_overdoses": counties.county_opioids_and_overdoses,
    "opioid_overdose_correlation": counties.opioid_overdose_correlation,
    "approx_prescribers_per_drug": quality.approx_prescribers_per_drug,
    "approx_provider_claims_quantiles": quality.approx_provider_claims_quantiles,
    "approx_heavy_drugs": quality.approx_heavy_drugs,
}

# Reports whose rows are exactly ordered by their definition.
ORDERED = {
    "high_volume",
    "spend_by_drug_type",
    "county_population_share",
    "opioid_grid_claims",
    "opioid_grid_filled",
    "opioid_outliers_join",
    "opioid_outliers_window",
}

REFERENCE_SQL = {
    "top_provider": claims.TOP_PROVIDER_SQL,
    "top_provider_details": claims.TOP_PROVIDER_DETAILS_SQL,
    "top_provider_by_name": claims.TOP_PROVIDER_BY_NAME_SQL,
    "top_specialty": claims.TOP_SPECIALTY_SQL,
    "top_opioid_specialty": claims.TOP_OPIOID_SPECIALTY_SQL,
    "idle_specialties_having": claims.IDLE_SPECIALTIES_HAVING_SQL,
    "idle_specialties_except": claims.IDLE_SPECIALTIES_EXCEPT_SQL,
    "opioid_share_all": claims.OPIOID_SHARE_ALL_SQL,
    "opioid_share_active": claims.OPIOID_SHARE_ACTIVE_SQL,
    "long_acting_opioid_share": claims.LONG_ACTING_OPIOID_SHARE_SQL,
    "idle_provider_count": claims.IDLE_PROVIDER_COUNT_SQL,
    "costliest_generic": claims.COSTLIEST_GENERIC_SQL,
    "costliest_generic_per_day": claims.COSTLIEST_GENERIC_PER_DAY_SQL,
    "generic_cost_report": claims.GENERIC_COST_REPORT_SQL,
    "senior_claim_share": claims.SENIOR_CLAIM_SHARE_SQL,
    "generic_substitution_savings": claims.GENERIC_SUBSTITUTION_SAVINGS_SQL,
    "drug_types": claims.DRUG_TYPES_SQL,
    "spend_by_drug_type": claims.SPEND_BY_DRUG_TYPE_SQL,
    "drug_name_duplication": claims.DRUG_NAME_DUPLICATION_SQL,
    "dedupe_drug_catalog": claims.DEDUPE_DRUG_CATALOG_SQL,
    "high_volume": claims.HIGH_VOLUME_SQL,
    "high_volume_flagged": claims.HIGH_VOLUME_FLAGGED_SQL,
    "high_volume_named": claims.HIGH_VOLUME_NAMED_SQL,
    "cbsa_count": geography.CBSA_COUNT_SQL,
    "largest_cbsa": geography.LARGEST_CBSA_SQL,
    "smallest_cbsa": geography.SMALLEST_CBSA_SQL,
    "largest_county_outside_cbsa": geography.LARGEST_COUNTY_OUTSIDE_CBSA_SQL,
    "high_overdose_rate_counties": geography.HIGH_OVERDOSE_RATE_COUNTIES_SQL,
    "high_overdose_count_counties": geography.HIGH_OVERDOSE_COUNT_COUNTIES_SQL,
    "state_population": geography.STATE_POPULATION_SQL,
    "county_population_share": geography.COUNTY_POPULATION_SHARE_SQL,
    "cbsa_population_report": geography.CBSA_POPULATION_REPORT_SQL,
    "cbsa_overdose_rate_by_year": geography.CBSA_OVERDOSE_RATE_BY_YEAR_SQL,
    "county_overdose_rate_by_year": geography.COUNTY_OVERDOSE_RATE_BY_YEAR_SQL,
    "opioid_grid": segments.OPIOID_GRID_SQL,
    "opioid_grid_claims": segments.OPIOID_GRID_CLAIMS_SQL,
    "opioid_grid_filled": segments.OPIOID_GRID_FILLED_SQL,
    "city_specialty_claims_filled": segments.CITY_SPECIALTY_CLAIMS_FILLED_SQL,
    "top_generics_family_practice": segments.TOP_GENERICS_FAMILY_PRACTICE_SQL,
    "top_generics_cardiology": segments.TOP_GENERICS_CARDIOLOGY_SQL,
    "shared_top_generics": segments.SHARED_TOP_GENERICS_SQL,
    "top_generics_per_specialty": segments.TOP_GENERICS_PER_SPECIALTY_SQL,
    "top_providers_nashville": segments.TOP_PROVIDERS_NASHVILLE_SQL,
    "top_providers_memphis": segments.TOP_PROVIDERS_MEMPHIS_SQL,
    "top_providers_by_city": segments.TOP_PROVIDERS_BY_CITY_SQL,
    "top_providers_by_city_union": segments.TOP_PROVIDERS_BY_CITY_UNION_SQL,
    "top_providers_per_specialty": segments.TOP_PROVIDERS_PER_SPECIALTY_SQL,
    "antipsychotic_top_providers": segments.ANTIPSYCHOTIC_TOP_PROVIDERS_SQL,
    "specialty_claims": subtotals.SPECIALTY_CLAIMS_SQL,
    "specialty_total_union": subtotals.SPECIALTY_TOTAL_UNION_SQL,
    "specialty_total_sets": subtotals.SPECIALTY_TOTAL_SETS_SQL,
    "specialty_flag_sets": subtotals.SPECIALTY_FLAG_SETS_SQL,
    "rollup_specialty_flag": subtotals.ROLLUP_SPECIALTY_FLAG_SQL,
    "rollup_flag_specialty": subtotals.ROLLUP_FLAG_SPECIALTY_SQL,
    "cube_flag_specialty": subtotals.CUBE_FLAG_SPECIALTY_SQL,
    "opioid_claims_long": subtotals.OPIOID_CLAIMS_LONG_SQL,
    "opioid_cost_per_claim_by_city": subtotals.OPIOID_COST_PER_CLAIM_BY_CITY_SQL,
    "opioid_pivot": subtotals.OPIOID_PIVOT_SQL,
    "opioid_pivot_by_generic": subtotals.OPIOID_PIVOT_BY_GENERIC_SQL,
    "opioid_outliers_join": outliers.OPIOID_OUTLIERS_JOIN_SQL,
    "opioid_outliers_window": outliers.OPIOID_OUTLIERS_WINDOW_SQL,
    "provider_opioid_rates": outliers.PROVIDER_OPIOID_RATES_SQL,
    "specialty_summary": outliers.SPECIALTY_SUMMARY_SQL,
    "above_average_specialties": outliers.ABOVE_AVERAGE_SPECIALTIES_SQL,
    "drug_prescriber_reach": quality.DRUG_PRESCRIBER_REACH_SQL,
    "prescription_key_duplication": quality.PRESCRIPTION_KEY_DUPLICATION_SQL,
    "drug_coprescribing": coprescribing.DRUG_COPRESCRIBING_SQL,
    "specialty_core_providers": concentration.SPECIALTY_CORE_PROVIDERS_SQL,
    "unlisted_drug_names": identities.UNLISTED_DRUG_NAMES_SQL,
    "county_opioids_and_overdoses": counties.COUNTY_OPIOIDS_AND_OVERDOSES_SQL,
    "opioid_overdose_correlation": counties.OPIOID_OVERDOSE_CORRELATION_SQL,
}
