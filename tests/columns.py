"""The names and types of the columns that each job returns. Every call that any test makes is held against them."""

from __future__ import annotations

import inspect
from functools import wraps

from pyspark.sql.types import StructType

from millrace.plans import (
    audits,
    batches,
    checking,
    delivery,
    loading,
    maintenance,
    schemas,
    searching,
    streams,
)

COLUMNS = {
    "add_ingest_metadata": """partition_id bigint, msg_offset bigint, batch_first_offset bigint, source_topic string,
        batch_id string, processed_time bigint, top_keys array<string>, document string""",
    "approx_distinct_ids": "index_name string, period string, deliveries bigint, approx_ids bigint",
    "approx_field_cardinality": "index_name string, field_path string, value_count bigint, approx_distinct bigint",
    "assign_document_id": """partition_id bigint, msg_offset bigint, name string, id_source string, name_id string,
        doc_id string""",
    "batch_by_count": "partition_id bigint, msg_offset bigint, batch_no bigint, batch_position int, batch_size int",
    "batch_by_count_or_timeout": """partition_id bigint, first_offset bigint, last_offset bigint, messages int,
        flushed_by string, flushed_at timestamp""",
    "batch_by_count_stream": """partition_id bigint, batch_no bigint, first_offset bigint, last_offset bigint,
        doc_ids array<string>""",
    "batch_by_timeout_stream": """partition_id bigint, first_offset bigint, last_offset bigint, messages int,
        offsets array<bigint>, doc_ids array<string>, flushed_by string, flushed_at timestamp,
        longest_wait_ms bigint""",
    "batch_flush_profile": """batch_size int, flushed_by string, batches bigint, messages bigint, largest_batch int,
        mean_wait_ms double""",
    "bulk_actions": """partition_id bigint, first_offset bigint, last_offset bigint, doc_ids array<string>,
        batch_id string, body string""",
    "bulk_item_errors": """batch_id string, attempt int, entry_no int, index_name string, sent_at timestamp,
        doc_id string, status int, error_type string, reason string, is_last_attempt boolean""",
    "bulk_latency_model": """batch_id string, attempt int, documents int, request_bytes bigint, took_ms bigint,
        predicted_ms double""",
    "check_required_fields": """partition_id bigint, msg_offset bigint, passed boolean, failed_field string,
        found_type string""",
    "check_unknown_fields": """index_name string, partition_id bigint, msg_offset bigint, unknown_fields string,
        unknown_count int""",
    "commit_delay": """hour_start timestamp, messages bigint, uncovered bigint, mean_delay_ms double,
        max_delay_ms bigint""",
    "compact_index": """doc_id string, name string, capital string, population bigint, layer_day date,
        dropped_versions bigint""",
    "conform_multi_fields": "doc_id string, field_path string, term string, occurrences bigint",
    "conform_nested": """partition_id bigint, msg_offset bigint, items array<struct<product_id:string, quantity:int,
        unit_price:float, subtotal:float>>, shipping_address array<struct<street:string, city:string, state:string,
        postal_code:string, country:string>>, mapping_errors array<string>""",
    "conform_objects": """partition_id bigint, msg_offset bigint, activeYears struct<start:int, end:int>,
        socialMedia string, social_keys array<string>, mapping_errors array<string>""",
    "conform_scalars": """partition_id bigint, msg_offset bigint, product_id string, name string, quantity bigint,
        price double, last_updated timestamp, mapping_errors array<string>""",
    "consumer_lag": """group_name string, partition_id bigint, next_offset bigint, unread_messages bigint,
        unread_bytes bigint, oldest_unread_ts timestamp""",
    "count_documents": "index_name string, documents bigint, replaced_versions bigint, last_message_ts timestamp",
    "dangling_references": "reference_path string, missing_id string, referring_documents bigint, was_rejected boolean",
    "date_range_filter": "doc_id string, customer_id string, order_date timestamp, status string, total_amount float",
    "decode_messages": """partition_id bigint, msg_offset bigint, message_text string, well_formed boolean,
        byte_count int""",
    "delivery_counts": """index_name string, batches bigint, bulk_success bigint, bulk_failures bigint,
        pending bigint, retries bigint""",
    "delivery_outages": """outage_no bigint, started_at timestamp, last_down_at timestamp, recovered_at timestamp,
        requests bigint, batches bigint, exhausted_requests bigint, failed_documents bigint""",
    "delivery_status_stream": """batch_id string, index_name string, documents int, state string, last_attempt int,
        attempts_logged int, first_sent_at timestamp, last_sent_at timestamp""",
    "document_history": """doc_id string, version bigint, name string, capital string, population bigint,
        valid_from timestamp, valid_to timestamp, change string""",
    "drop_redeliveries_stream": """partition_id bigint, msg_offset bigint, topic string, msg_ts timestamp,
        msg_key string, payload_bytes int""",
    "enrich_order_items": """doc_id string, item_no int, order_date timestamp, product_id string, quantity int,
        subtotal float, product_name string, category string, customer_type string""",
    "field_profile": """index_name string, field_name string, missing_count bigint, null_count bigint,
        misfit_count bigint, fit_count bigint""",
    "flatten_singer_songs": """doc_id string, album_no int, song_no int, singer_name string, album_name string,
        release_date timestamp, title string, duration int""",
    "hot_document_ids": "doc_id string, approx_writes bigint, total_writes bigint",
    "hourly_counts_stream": """topic string, hour_start timestamp, received bigint, processed bigint,
        invalid_json bigint, invalid_schema bigint""",
    "id_collisions": "index_name string, name_id string, documents bigint, spellings bigint, surviving_doc_id string",
    "index_as_of": """doc_id string, name string, capital string, population bigint, msg_ts timestamp,
        later_versions bigint""",
    "infer_field_types": """index_name string, field_path string, inferred_type string, messages bigint,
        conflicting bigint""",
    "ingest_and_search": """hit_rank int, doc_id string, name string, capital string, population bigint,
        total_hits bigint""",
    "ingest_backfill": """doc_id string, name string, capital string, population bigint, source_topic string,
        batch_id string, processed_time bigint, partition_id bigint, batch_first_offset bigint""",
    "ingest_by_mapping": """mapping_type string, index_name string, outcome string, received bigint,
        invalid_json bigint, invalid_schema bigint, unstorable bigint, documents bigint""",
    "ingest_counts": "received bigint, processed bigint, invalid_json bigint, invalid_schema bigint",
    "ingest_customers": """doc_id string, customer_id string, first_name string, last_name string, email string,
        phone string, address array<struct<street:string, city:string, state:string, postal_code:string,
        country:string>>, registration_date timestamp, last_purchase_date timestamp, customer_type string,
        loyalty_points int, preferences array<struct<category:string, preferred_contact:string>>,
        purchase_history array<struct<order_id:string, purchase_date:timestamp, total_amount:float>>,
        source_topic string, batch_id string, processed_time bigint""",
    "ingest_employees": """doc_id string, employee_id string, first_name string, last_name string, email string,
        phone string, hire_date timestamp, department string, position string, manager_id string, salary float,
        permissions array<struct<resource:string, access_level:string>>, skills array<string>,
        projects array<struct<project_id:string, role:string, start_date:timestamp>>, source_topic string,
        batch_id string, processed_time bigint""",
    "ingest_flowers": """doc_id string, flowerId string, name string, color string, price float, quantity int,
        season string, supplier struct<id:string, name:string, location:string>, lastUpdated timestamp,
        source_topic string, batch_id string, processed_time bigint""",
    "ingest_inventory": """doc_id string, product_id string, name string, description string, category string,
        price float, quantity int, supplier_id string, last_updated timestamp, status string, tags array<string>,
        metadata struct<created_by:string, last_modified_by:string>, source_topic string, batch_id string,
        processed_time bigint""",
    "ingest_orders": """doc_id string, order_id string, customer_id string, order_date timestamp, status string,
        total_amount float, payment_method string, items array<struct<product_id:string, quantity:int,
        unit_price:float, subtotal:float>>, shipping_address array<struct<street:string, city:string, state:string,
        postal_code:string, country:string>>, shipping_method string, tracking_number string,
        metadata struct<created_by:string, last_modified:timestamp, notes:string>, source_topic string,
        batch_id string, processed_time bigint""",
    "ingest_singers": """doc_id string, singerId string, name string, stageName string, birthDate timestamp,
        nationality string, genres array<string>, activeYears struct<start:int, end:int>,
        albums array<struct<name:string, releaseDate:timestamp, songs:array<struct<title:string, duration:int>>>>,
        awards array<struct<name:string, year:int, category:string>>, monthlyListeners bigint,
        socialMedia struct<instagram:string, twitter:string, youtube:string>, lastUpdated timestamp,
        source_topic string, batch_id string, processed_time bigint""",
    "ingest_stream": """doc_id string, name string, capital string, population bigint, source_topic string,
        batch_id string, processed_time bigint""",
    "ingest_stream_restart": """doc_id string, name string, capital string, population bigint, partition_id bigint,
        msg_offset bigint, deliveries bigint""",
    "ingest_to_bulk_endpoint": """partition_id bigint, msg_offset bigint, index_name string, doc_id string,
        name string, capital string, population bigint, source_topic string, batch_id string""",
    "ingest_with_inferred_mapping": """index_name string, partition_id bigint, msg_offset bigint, msg_ts timestamp,
        doc_id string, outcome string, reason string, detail string, fixed_types array<struct<field_path:string,
        field_type:string>>""",
    "ingest_with_settings": """doc_id string, name string, capital string, population bigint, continent string,
        zone array<string>, census_date timestamp, source_topic string, batch_id string, processed_time bigint""",
    "ingest_with_timed_delivery": """partition_id bigint, msg_offset bigint, doc_id string, name string,
        capital string, population bigint, arrived_ms bigint, flushed_by string, batch_id string,
        processed_time bigint, is_current boolean""",
    "keep_valid": "partition_id bigint, msg_offset bigint, msg_ts timestamp, doc_id string, message_text string",
    "latest_per_id": """doc_id string, partition_id bigint, msg_offset bigint, msg_ts timestamp, raw_text string,
        versions bigint""",
    "list_range_filter": "doc_id string, name string, matching_tags array<string>, sort_tag string",
    "live_counters_stream": """received bigint, processed bigint, invalid_json bigint, invalid_schema bigint,
        bulk_success bigint, bulk_failures bigint, readings array<struct<received:bigint, processed:bigint,
        invalid_json:bigint, invalid_schema:bigint, bulk_success:bigint, bulk_failures:bigint>>""",
    "manager_chains": "doc_id string, chain_end string, top_doc_id string, depth bigint",
    "match_all": """hit_rank int, index_name string, doc_id string, name string, capital string, population bigint,
        source_topic string, batch_id string, processed_time bigint, total_hits bigint""",
    "nested_range_filter": "doc_id string, name string, matching_albums bigint, matching_songs bigint",
    "normalize_json": """partition_id bigint, msg_offset bigint, document string, key_order string, name string,
        capital string, population double""",
    "offset_audit": """index_name string, partition_id bigint, messages bigint, repeats bigint, gaps bigint,
        missing_offsets bigint, late_messages bigint, max_lateness_ms bigint""",
    "parse_objects": "partition_id bigint, msg_offset bigint, outcome string, root_type string, key_count int",
    "payload_size_quantiles": "index_name string, per_mille int, payloads bigint, size_bytes bigint, max_bytes bigint",
    "range_filter": "doc_id string, name string, capital string, population bigint",
    "read_topic": """topic string, partition_id bigint, deliveries bigint, messages bigint, first_offset bigint,
        last_offset bigint, first_ts timestamp, last_ts timestamp, null_payloads bigint, payload_bytes bigint""",
    "reconcile_index": """doc_id string, state string, differing_fields string, topic_population bigint,
        index_population bigint""",
    "redrive_failed_documents": """doc_id string, batch_id string, sent_at timestamp, error_type string, name string,
        capital string, population bigint""",
    "reindex_with_new_mapping": """doc_id string, name string, price double, quantity bigint, partition_id bigint,
        msg_offset bigint, change string""",
    "reject_runs": """partition_id bigint, first_offset bigint, last_offset bigint, messages bigint,
        invalid_json bigint, first_ts timestamp, last_ts timestamp""",
    "reject_summary": """index_name string, status string, reason string, detail string, messages bigint,
        first_seen timestamp, last_seen timestamp""",
    "rejected_messages": """partition_id bigint, msg_offset bigint, msg_ts timestamp, status string, reason string,
        detail string, raw_text string""",
    "replay_rejects": """doc_id string, name string, capital string, population bigint, continent string,
        currency string, recovered bigint, action string""",
    "resume_from_commits": """doc_id string, name string, capital string, population bigint, partition_id bigint,
        msg_offset bigint""",
    "route_topics_stream": """index_name string, doc_id string, source_topic string, partition_id bigint,
        msg_offset bigint, msg_ts timestamp""",
    "saved_search_counts": "search_id bigint, total_hits bigint",
    "saved_search_hits": """search_id bigint, hit_rank int, doc_id string, name string, capital string,
        population bigint""",
    "schema_drift": """index_name string, field_path string, messages bigint, first_seen timestamp,
        last_seen timestamp, json_types array<string>""",
    "sort_top_k": "hit_rank int, doc_id string, last_name string, first_name string, email string",
    "sorted_export": "hit_rank bigint, page_no bigint, doc_id string, name string, capital string, population bigint",
    "split_ids": "doc_id string, clean_id string, group_size bigint, is_latest boolean",
    "stale_overwrites": """doc_id string, partition_id bigint, late_offset bigint, late_ts timestamp,
        newest_ts timestamp""",
    "standing_search_stream": """doc_id string, name string, capital string, population bigint, state string,
        first_match_ts timestamp""",
    "upsert_into": """doc_id string, name string, capital string, population bigint, source_topic string,
        batch_id string, processed_time bigint, action string""",
    "write_bulk": """partition_id bigint, msg_offset bigint, doc_id string, batch_first_offset bigint, attempts int,
        batch_ok boolean, error string""",
}


def check_columns_of_all_jobs():
    """Wrap every job so that a renamed, retyped or reordered column fails the test that called it."""
    for module in (
        audits,
        batches,
        checking,
        delivery,
        loading,
        maintenance,
        schemas,
        searching,
        streams,
    ):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not name.startswith("_"):
                setattr(module, name, _wrap_with_schema_check(job, COLUMNS[name]))


def _wrap_with_schema_check(job, columns):
    @wraps(job)
    def run(*arguments, **options):
        result = job(*arguments, **options)
        # A job may call another with a different mapping, and so with different columns.
        if inspect.currentframe().f_back.f_globals["__name__"] != job.__module__:
            assert (
                result.schema.simpleString()
                == StructType.fromDDL(columns).simpleString()
            ), job.__name__
        return result

    return run
