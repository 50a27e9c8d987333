"""Registry of all jobs and reports that run on a table source, grouped by category."""

from tillhouse.analytics import (
    activity,
    baskets,
    churn,
    customers,
    experiment_impact,
    experiment_validity,
    experiments,
    measures,
    revenue,
    sketches,
    slices,
)
from tillhouse.models import (
    churn_risk,
    clusters,
    customer_value,
    forecast,
    recommendations,
    segments,
    uplift,
)
from tillhouse.plans import (
    backfill,
    dashboard,
    history,
    orders,
    publishing,
    repair,
    table_loads,
    warehouse_load,
)
from tillhouse.quality import reconciliation, staging, timeliness, warehouse

JOBS_BY_CATEGORY = {
    "Loading": [
        warehouse_load.rebuild_warehouse,
        warehouse_load.incremental_warehouse_load,
        orders.merge_sales_by_order_id,
        backfill.backfill_sales,
        backfill.resume_interrupted_load,
        table_loads.upsert_dim_customer,
        table_loads.infer_sales_only_customers,
        table_loads.load_dim_product,
        table_loads.load_dim_channel,
        table_loads.load_dim_experiment,
        table_loads.load_fact_sales,
        table_loads.upsert_fact_churn,
        table_loads.load_fact_ab_test,
        history.customer_profile_history,
        repair.repair_warehouse,
    ],
    "Publishing": [
        publishing.publish_analytics_reports,
        publishing.export_sales_star,
        publishing.restate_monthly_revenue,
        dashboard.refresh_dashboard_model,
    ],
    "Data quality": [
        staging.landing_file_audit,
        staging.staging_preview,
        staging.staging_column_profile,
        staging.staged_duplicate_keys,
        staging.quarantine_staged_sales,
        staging.enforce_load_constraints,
        warehouse.row_counts,
        warehouse.orphan_checks,
        warehouse.null_checks,
        warehouse.business_rules,
        warehouse.duplicate_checks,
        warehouse.sanity_checks,
        warehouse.warehouse_constraint_report,
        warehouse.warehouse_quality_report,
        warehouse.warehouse_acceptance_suite,
        warehouse.orphan_key_details,
        warehouse.business_rule_violations,
        reconciliation.sales_amount_reconciliation,
        reconciliation.churn_spend_reconciliation,
        reconciliation.repeated_sales,
        reconciliation.churn_state_reconciliation,
        timeliness.sales_delivery_lag,
        timeliness.unusual_sales_days,
    ],
    "Revenue": [
        revenue.monthly_channel_revenue,
        revenue.monthly_revenue,
        revenue.channel_revenue,
        revenue.top_products,
        revenue.calendar_daily_sales,
        revenue.retail_kpi_growth,
        measures.default_summaries,
        measures.slicer_values,
        slices.sliced_sales,
    ],
    "Churn": [
        churn.churn_kpis,
        churn.churn_by_membership,
        churn.churn_by_region,
        churn.churn_by_segment,
        churn.segment_averages,
        churn.spend_satisfaction,
        churn.churn_decomposition,
        churn.sliced_churn,
        churn.churn_trend,
        churn.churn_seasonality,
        churn.churned_revenue,
        slices.churned_revenue_breakdown,
        churn.churn_influencers,
        churn.churn_survival,
    ],
    "Experiments": [
        experiments.ab_conversion,
        experiments.ab_conversion_revenue,
        experiments.ab_kpis,
        experiments.ab_lift,
        experiments.ab_matrix,
        experiments.ab_trend,
        experiments.ab_confidence_interval,
        experiments.ab_interval_trend,
        experiments.ab_lift_by_segment,
        experiment_validity.ab_assignment_audit,
        experiment_validity.experiment_overlap,
        experiment_validity.ab_significance,
        experiment_validity.ab_detectable_lift,
        experiment_validity.ab_bootstrap_revenue,
        experiment_impact.ab_churn_guardrail,
        experiment_impact.ab_sales_attribution,
    ],
    "Customers and baskets": [
        customers.customer_tenure,
        customers.customer_360,
        customers.rfm_segments,
        customers.customer_revenue_concentration,
        activity.cohort_retention,
        activity.monthly_customer_flows,
        activity.rolling_active_customers,
        baskets.product_affinity,
        baskets.frequent_product_sets,
    ],
    "Sketches": [
        sketches.approx_distinct_buyers,
        sketches.approx_order_value_quantiles,
        sketches.approx_heavy_hitters,
    ],
    "Models": [
        churn_risk.churn_prediction,
        churn_risk.churn_driver_regression,
        uplift.conversion_uplift,
        clusters.customer_clusters,
        segments.churn_top_segments,
        recommendations.product_recommendations,
        forecast.revenue_forecast,
        customer_value.customer_value_prediction,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
