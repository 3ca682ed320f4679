"""Table contracts of the layered loads: one column list per source entity.

Each line declares one curated column, in table order:

    name type [!] [= default]

``type`` is a Spark SQL type, ``varchar(n)`` (a string refused above ``n`` characters),
``array<...>``, ``variant``, or ``point`` (a longitude/latitude pair from GeoJSON or WKT text);
``!`` marks a required (not null) column; ``= default`` fills the column only when its key is
absent from the record (a JSON null stays null). Every table also carries the three audit
columns ``_etl_batch_id``, ``_etl_insert_date_time`` and ``_etl_update_date_time``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

AUDIT_COLUMNS = [("_etl_batch_id", "string"), ("_etl_insert_date_time", "timestamp_ntz"),
                 ("_etl_update_date_time", "timestamp_ntz")]

POINT_TYPE = "struct<lon:double,lat:double>"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    required: bool = False
    default: object = None
    has_default: bool = False
    max_length: int | None = None

    @property
    def spark_type(self) -> str:
        if self.max_length is not None:
            return "string"
        if self.type == "point":
            return POINT_TYPE
        return self.type


@dataclass(frozen=True)
class EntityContract:
    entity: str
    table: str
    columns: list[ColumnSpec] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema_ddl(self, audit: bool = True) -> str:
        cols = [(c.name, c.spark_type) for c in self.columns] + (AUDIT_COLUMNS if audit else [])
        return ", ".join(f"`{n}` {t}" for n, t in cols)


_LINE = re.compile(r"^(\w+)\s+(\S+)(\s+!)?(?:\s+=\s+(.+))?$")


def _literal(text: str):
    if text.startswith("'") and text.endswith("'"):
        return text[1:-1]
    if text in ("true", "false"):
        return text == "true"
    return int(text)


def contract(entity: str, table: str, spec: str) -> EntityContract:
    columns = []
    for line in spec.strip().splitlines():
        m = _LINE.match(line.strip())
        if not m:
            raise ValueError(f"bad column line in {table}: {line!r}")
        name, typ, required, default = m.groups()
        max_length = None
        vm = re.fullmatch(r"varchar\((\d+)\)", typ)
        if vm:
            max_length = int(vm.group(1))
        columns.append(ColumnSpec(name, typ, bool(required), _literal(default) if default else None,
                                  default is not None, max_length))
    return EntityContract(entity, table, columns)


ADMINISTRATORS = contract("oms_public.administrators", "administrators", """
id decimal(38,0) !
first_name varchar(255) = 'null'
last_name varchar(255) = 'null'
admin_mobile decimal(38,0) !
level decimal(38,0) = 0
email varchar(255) ! = ''
encrypted_password varchar(255) ! = ''
reset_password_token varchar(255)
reset_password_sent_at timestamp_ntz
remember_created_at timestamp_ntz
sign_in_count decimal(38,0) ! = 0
current_sign_in_at timestamp_ntz
last_sign_in_at timestamp_ntz
current_sign_in_ip string
last_sign_in_ip string
roles_mask decimal(38,0)
created_at timestamp_ntz
updated_at timestamp_ntz
geo_region_id decimal(38,0)
new_password_entered boolean = false
deleted_at timestamp_ntz
confirmed_at timestamp_ntz
confirmation_sent_at timestamp_ntz
unconfirmed_email varchar(255)
confirmation_token varchar(255)
unique_session_id varchar(20)
drishti_sessionid varchar(255)
drishti_campaign_id decimal(38,0)
status decimal(38,0) ! = 0
crtobjectid varchar(255)
role_changer_id decimal(38,0)
salesforce_id varchar(255)
current_user_platform decimal(38,0)
current_user_platform_updated_at timestamp_ntz
current_customer_crt_id varchar(255)
use_new_order_detail boolean = false
provider varchar(255) = 'null'
uid varchar(255) = 'null'
""")

ACCOUNT_HISTORIES = contract("sfms_public.sf_account_histories", "sf_account_histories", """
id decimal(38,0) !
created_by_id string !
created_date timestamp_ntz !
field string !
salesforce_id string !
account_salesforce_id string !
new_value string
old_value string
created_at timestamp_ntz !
updated_at timestamp_ntz !
""")

BANNERS = contract("commons_crm.banners", "banners", """
id decimal(38,0) !
image_url string !
landing_url string
created_at timestamp !
updated_at timestamp !
priority decimal(38,0) !
status string !
""")

_METADATA = """
key string !
value string
created_at timestamp_ntz !
updated_at timestamp_ntz !
"""
PUBLIC_METADATA = contract("commons_public.ar_internal_metadata", "public_ar_internal_metadata", _METADATA)
VP_METADATA = contract("commons_vp.ar_internal_metadata", "vp_ar_internal_metadata", _METADATA)

AWARD_RUNS = contract("commons_rnr.award_computer_runs", "award_computer_runs", """
id decimal(38,0) !
type string !
award_computer_id decimal(38,0) !
driver_id decimal(38,0) !
wallet_amount decimal(38,0)
fuel_quantity decimal(38,0)
wallet_txn_id string
multiplier_value decimal(38,15)
start_date date
end_date date
created_at timestamp_ntz !
updated_at timestamp_ntz !
disadvantage_duration decimal(38,0)
price decimal(38,0)
vehicle_id decimal(38,0)
insurance_discount decimal(38,0)
benefit_type decimal(38,0)
coupon_id decimal(38,0)
""")

COMPLETED_SPOT_ORDERS = contract("oms_agg.completed_spot_orders", "completed_spot_orders", """
id decimal(38,0) !
order_id varchar(255)
customer_id decimal(38,0)
customer_mobile varchar(255)
driver_id decimal(38,0)
driver_name varchar(255)
source decimal(38,0)
status decimal(38,0)
pickup_time decimal(38,0)
from_address varchar(1023)
from_address_landmark varchar(1023)
from_address_lat decimal(38,15)
from_address_long decimal(38,15)
to_address varchar(1023)
to_address_landmark varchar(1023)
to_address_lat decimal(38,15)
to_address_long decimal(38,15)
delivery_notification decimal(38,0)
vehicle_id decimal(38,0)
discount_id decimal(38,0)
nature_of_goods varchar(255)
quantity_of_goods varchar(255)
freight_charge decimal(38,15)
service_tax decimal(38,15)
grand_total decimal(38,15)
total_paid decimal(38,15)
balance_due decimal(38,15)
total_time decimal(38,15)
payment_mode decimal(38,0)
rating decimal(38,0)
end_notification decimal(38,0)
trip_accepted_time decimal(38,0)
trip_started_time decimal(38,0)
trip_ended_time decimal(38,0)
job_ended_time decimal(38,0)
loading_timestamps array<bigint>
unloading_timestamps array<bigint>
driver_reassignment_count decimal(38,0)
tele_agent_id decimal(38,0)
dispatch_agent_id decimal(38,0)
institutional_order_id decimal(38,0)
created_at timestamp_ntz
updated_at timestamp_ntz
institutional_order_driver_assignment_delayed_job_id decimal(38,0)
tracking_url varchar(255)
is_premium boolean
hourlypackage_id decimal(38,0)
is_return boolean
shift_id decimal(38,0)
geo_region_id decimal(38,0)
labourers decimal(38,0)
estimated_duration decimal(38,0)
invoice_number varchar(255)
customer_fare decimal(38,15)
cancel_reason_id decimal(38,0)
cancel_reason_comment string
tried_driver_id array<bigint>
forward_from varchar(255)
postpaid boolean
completed_order_image_link varchar(255)
short_invoice_pdf_url varchar(255)
short_invoice_html_url varchar(255)
business_types_id decimal(38,0)
payment_cd string
payment_status decimal(38,0)
waiting_points array<string>
prepayment_ts decimal(38,0)
driver_rating decimal(38,15)
driver_must_leave_time timestamp_ntz
driver_acceptance_location point
business_type_description varchar(255)
extra_sms_mobiles array<string>
intercity_flag decimal(38,0)
ride_type decimal(38,0)
marketing_admin_id decimal(38,0)
acknowledgement_required boolean
assign_manually boolean
order_type decimal(38,0)
is_book_later boolean
previous_due decimal(38,15)
customer_fare_without_previous_due decimal(38,15)
acknowledgement_link varchar(255)
receiver_name varchar(255)
last_fare_update_reason_id decimal(38,0)
receiver_mobile_number varchar(255)
estimated_fare_version_id decimal(38,0)
default_fare_version_id decimal(38,0)
last_customer_fare_updated_at timestamp_ntz
pickup_vicinity_timestamp decimal(38,0)
deleted_at timestamp_ntz
accept_vicinity_timestamp decimal(38,0)
trip_start_entry_timestamp decimal(38,0)
trip_start_exit_timestamp decimal(38,0)
trip_end_entry_timestamp decimal(38,0)
is_return_actual boolean
is_delayed boolean
tried_driver_ids_hash variant
original_pickup_time decimal(38,0)
invoice_pdf_uri varchar(255)
reference_order_id decimal(38,0)
manual_completion_reason decimal(38,0)
rating_reason_ids array<string>
rating_comment string
customer_type decimal(38,0)
placer_number varchar(255)
pickup_entry_ts decimal(38,0)
pickup_exit_ts decimal(38,0)
fos_id decimal(38,0)
loading_time decimal(38,0)
rating_by_driver decimal(38,25)
customer_location point
trip_cancelled_time decimal(38,0)
manual_end_trip_reason_id decimal(38,0)
driver_collected_cash decimal(38,25)
nav_restrictions varchar(255)
pickup_phone_number varchar(255)
use_platform_credits boolean
surge_applicable boolean
surge_multiplier decimal(38,15)
surge_score decimal(38,15)
try_book_till boolean
customer_gstin boolean
start_trip_otp boolean
order_date date
msisdn varchar(255)
""")

# Curated driver app events: device and session columns, then one column per attribute key
# (``a_`` + key, text) and per measure key (``m_`` + key) of the event's JSON fields.
APP_EVENT_COLUMNS = contract("app_telemetry.driver_app_events", "driver_app_events", """
event_type string !
event_timestamp timestamp_ntz !
arrival_timestamp timestamp_ntz !
event_version string !
application_version_name string
application_version_code string
client_id string !
client_cognito_id string
device_model string
device_make string
device_platform_name string
device_platform_version string
session_id string
session_start_timestamp timestamp_ntz
session_stop_timestamp timestamp_ntz
driver_id decimal(38,0) !
upload_tag string !
a_msisdn string
a_order_id string
a_session_id string
a_order_session_id string
a_state string
a_tag string
a_timestamp string
a_time string
a_time_spent string
a_guide_id string
a_slide_id string
a_button string
a_amazon_id string
a_bucket string
a_key string
a_progress_event string
a_progress string
a_error_message string
a_uri string
a_method string
a_error_code string
a_receiver string
a_action string
a_type string
a_location string
a_request_code string
a_result_code string
a_reason string
a_has_resolution string
a_showing_layout string
a_order_details string
a_check string
a_cycle_type string
a_period_str string
a_cache_key string
a_cache_status string
a_cache_event string
a_job_tag string
a_allowed string
a_slide_rank string
a_inited string
a_error_stacktrace string
a_desc string
a_granted string
a_retry_request string
a_ref string
m_payload_size bigint
m_time_taken bigint
a_is_online string
a_new_order_id string
a_retry_count decimal(38,0)
a_source string
a_zombie_identifier string
a_success string
a_connectivity_manager_present string
a_network_info_present string
a_is_network_connected string
a_network_type string
""")

# The curated completed orders narrowed to what lifetime order and value figures read.
ORDER_VALUE_SOURCE_COLUMNS = ["id", "customer_id", "vehicle_id", "geo_region_id",
                              "customer_fare_without_previous_due", "order_date", "updated_at"]

CONTRACTS = {c.entity: c for c in [ADMINISTRATORS, ACCOUNT_HISTORIES, BANNERS, PUBLIC_METADATA, VP_METADATA,
                                    AWARD_RUNS, COMPLETED_SPOT_ORDERS]}
