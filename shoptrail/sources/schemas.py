"""The declared schema of every input table."""

NO_ID = -1
"""Sentinel for a missing ID in `click_category_id` and `click_product_id`."""

_TOPIC_RECORD_SCHEMA = (
    "log_shard bigint, log_offset bigint, arrived_at timestamp, log_line string"
)

SCHEMAS = {
    "user_visit_action": (
        "action_date string, user_id bigint, session_id string, page_id bigint, action_time string, "
        "search_keyword string, click_category_id bigint, click_product_id bigint, "
        "order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string, "
        "city_id bigint"
    ),
    "user_info": "user_id bigint, username string, full_name string, age int, professional string, gender string",
    "product_info": "product_id bigint, product_name string, extend_info string",
    "city_info": "city_id bigint, city_name string, area string",
    "ads_log": _TOPIC_RECORD_SCHEMA,
    "partner_ads_log": _TOPIC_RECORD_SCHEMA,
    "click_reviews": "review_id bigint, user_id string, reviewed_at timestamp, verdict string",
    "ad_blacklist": "user_id string",
    "report_tasks": "task_id string, conditions string",
    "service_requests": "request_id bigint, body string",
}
