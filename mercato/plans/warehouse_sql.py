"""The staging layer and warehouse stated as DuckDB SQL over the raw tables.

An independent statement of what the Spark jobs compute, for checking them:
``WAREHOUSE_SQL`` is a ``WITH`` clause that defines the staged tables, the
current orders, the dimensions and both facts as named views over the raw
tables (``mkt_orders``, ``mkt_order_items``, ...). Report statements append
their final ``SELECT`` to it.
"""

from __future__ import annotations

# Accented letters and their plain forms, position by position (city repair).
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"

_STATES = (
    ("AC", "Acre"), ("AL", "Alagoas"), ("AM", "Amazonas"), ("AP", "Amapa"), ("BA", "Bahia"),
    ("CE", "Ceara"), ("DF", "Distrito Federal"), ("ES", "Espirito Santo"), ("GO", "Goias"),
    ("MA", "Maranhao"), ("MG", "Minas Gerais"), ("MS", "Mato Grosso do Sul"), ("MT", "Mato Grosso"),
    ("PA", "Para"), ("PB", "Paraiba"), ("PE", "Pernambuco"), ("PI", "Piaui"), ("PR", "Parana"),
    ("RJ", "Rio de Janeiro"), ("RN", "Rio Grande do Norte"), ("RO", "Rondonia"), ("RR", "Roraima"),
    ("RS", "Rio Grande do Sul"), ("SC", "Santa Catarina"), ("SE", "Sergipe"), ("SP", "Sao Paulo"),
    ("TO", "Tocantins"),
)


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _time(c: str) -> str:
    s = _trim(rf"regexp_replace({c}, '[\p{{Cc}}\p{{Cf}}]', '', 'g')")
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
    return f"CASE WHEN regexp_full_match({s}, '{shape}') THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) END"


def _dec(c: str, p: int, s: int) -> str:
    return (
        rf"CASE WHEN regexp_full_match({_trim(c)}, '-?[0-9]+(\.[0-9]+)?') "
        f"THEN TRY_CAST({_trim(c)} AS DECIMAL({p},{s})) END"
    )


def _display(c: str) -> str:
    collapsed = rf"lower(trim(regexp_replace({c}, '\s+', ' ', 'g')))"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {collapsed} = '' THEN '' ELSE "
        f"array_to_string(list_transform(string_split({collapsed}, ' '), lambda w: upper(w[1]) || w[2:]), ' ') END"
    )


def _state(c: str) -> str:
    cases = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in _STATES)
    return f"coalesce(CASE upper({_trim(c)}) {cases} END, {c})"


def _clean_city(c: str) -> str:
    s = f"lower({c})"
    s = f"regexp_replace({s}, '%26apos%3b|&apos;|&#39;', '''', 'g')"
    s = rf"regexp_replace({s}, '%[0-9a-f]{{2}}|&[a-z]+;|\.{{2,}}', '', 'g')"
    s = f"regexp_replace({s}, '[`´’]', '''', 'g')"
    s = f"regexp_replace({s}, '[£³ºª°*]', '', 'g')"
    s = f"translate({s}, '{_ACCENTED}', '{_PLAIN}')"
    s = f"regexp_replace({s}, '[0-9]', '', 'g')"
    s = rf"regexp_replace({s}, '(?s)[,(\-].*', '')"
    s = rf"regexp_replace({s}, '\s+', ' ', 'g')"
    s = f"trim(regexp_replace({s}, '^[^a-z]+', ''))"
    return f"nullif({s}, '')"


CLEAN_CITY_SQL = _clean_city

_ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
_PRODUCT_NUMBERS = (
    ("product_name_lenght", 3),
    ("product_description_lenght", 5),
    ("product_photos_qty", 3),
    ("product_weight_g", 5),
    ("product_length_cm", 3),
    ("product_height_cm", 3),
    ("product_width_cm", 3),
)
_INVISIBLE = r"'[\p{Cc}\p{Cf}]'"

WAREHOUSE_SQL = f"""
WITH
stg_category_translation AS (
  SELECT k AS product_category_name, min(e) AS product_category_name_english
  FROM (SELECT {_trim(f"regexp_replace(product_category_name, {_INVISIBLE}, '', 'g')")} AS k,
               {_trim(f"regexp_replace(product_category_name_english, {_INVISIBLE}, '', 'g')")} AS e
        FROM mkt_category_translation)
  WHERE k IS NOT NULL GROUP BY k
),
stg_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         {_display('customer_city')} AS customer_city, {_state('customer_state')} AS customer_state
  FROM mkt_customers
),
stg_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
         {_display('seller_city')} AS seller_city, {_state('seller_state')} AS seller_state
  FROM mkt_sellers
),
stg_geolocation AS (
  SELECT geolocation_zip_code_prefix,
         {_dec('geolocation_lat', 9, 6)} AS geolocation_lat, {_dec('geolocation_lng', 9, 6)} AS geolocation_lng,
         {_display(_clean_city('geolocation_city'))} AS geolocation_city,
         {_state('geolocation_state')} AS geolocation_state
  FROM mkt_geolocation
),
stg_order_items AS (
  SELECT order_id, {_dec('order_item_id', 3, 0)} AS order_item_id, product_id, seller_id,
         {_time('shipping_limit_date')} AS shipping_limit_date,
         {_dec('price', 18, 2)} AS price, {_dec('freight_value', 18, 2)} AS freight_value
  FROM mkt_order_items
),
stg_order_payments AS (
  SELECT order_id, {_dec('payment_sequential', 3, 0)} AS payment_sequential, payment_type,
         {_dec('payment_installments', 3, 0)} AS payment_installments, {_dec('payment_value', 18, 2)} AS payment_value
  FROM mkt_order_payments
),
stg_order_reviews AS (
  SELECT review_id, order_id, {_dec('review_score', 3, 0)} AS review_score,
         review_comment_title, review_comment_message,
         {_time('review_creation_date')} AS review_creation_date,
         {_time('review_answer_timestamp')} AS review_answer_timestamp
  FROM mkt_order_reviews
),
stg_orders AS (
  SELECT order_id, customer_id, order_status,
         {", ".join(f"{_time(c)} AS {c}" for c in _ORDER_TIMES)},
         CAST({_time('order_estimated_delivery_date')} AS DATE) AS order_estimated_delivery_date
  FROM mkt_orders
),
stg_products AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name,
         {", ".join(f"{_dec('p.' + c, d, 0)} AS {c}" for c, d in _PRODUCT_NUMBERS)}
  FROM mkt_products p LEFT JOIN stg_category_translation t
    ON {_trim('p.product_category_name')} = t.product_category_name
),
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY ((order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
               + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT
               + (order_estimated_delivery_date IS NOT NULL)::INT) DESC,
               order_status NULLS FIRST, customer_id NULLS FIRST,
               order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
               order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
               order_estimated_delivery_date NULLS FIRST) AS rn
    FROM stg_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1
),
items_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, order_item_id
      ORDER BY product_id NULLS FIRST, seller_id NULLS FIRST, price NULLS FIRST,
               freight_value NULLS FIRST, shipping_limit_date NULLS FIRST) AS rn
    FROM stg_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
  WHERE rn = 1
),
fact_order_items AS (
  SELECT i.order_id, CAST(i.order_item_id AS INTEGER) AS order_item_id, i.product_id, i.seller_id,
         o.customer_id, CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
         i.price, i.freight_value, CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_value
  FROM items_dedup i JOIN current_orders o ON i.order_id = o.order_id
),
dim_customer AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST,
               customer_city NULLS FIRST, customer_state NULLS FIRST) AS rn
    FROM stg_customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1
),
dim_seller AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seller_id
      ORDER BY seller_zip_code_prefix NULLS FIRST, seller_city NULLS FIRST, seller_state NULLS FIRST) AS rn
    FROM stg_sellers WHERE seller_id IS NOT NULL)
  WHERE rn = 1
),
dim_product AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_category_name NULLS FIRST) AS rn
    FROM stg_products WHERE product_id IS NOT NULL)
  WHERE rn = 1
),
dim_location AS (
  SELECT md5(to_json([geolocation_zip_code_prefix, geolocation_city, geolocation_state])) AS location_key,
         geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS city, geolocation_state AS state,
         avg(CAST(geolocation_lat AS DOUBLE)) AS latitude, avg(CAST(geolocation_lng AS DOUBLE)) AS longitude,
         count(*) AS samples
  FROM stg_geolocation GROUP BY ALL
),
best_location AS (
  SELECT zip_code_prefix, location_key, city AS location_city, state AS location_state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY zip_code_prefix ORDER BY samples DESC, city NULLS LAST, state NULLS LAST) AS rn
    FROM dim_location WHERE zip_code_prefix IS NOT NULL)
  WHERE rn = 1
),
link_customer_location AS (
  SELECT c.*, b.location_key, b.location_city, b.location_state
  FROM dim_customer c LEFT JOIN best_location b ON c.customer_zip_code_prefix = b.zip_code_prefix
),
link_seller_location AS (
  SELECT s.*, b.location_key, b.location_city, b.location_state
  FROM dim_seller s LEFT JOIN best_location b ON s.seller_zip_code_prefix = b.zip_code_prefix
),
review_scores AS (
  SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS avg_review_score
  FROM (SELECT DISTINCT order_id, review_id, review_score FROM stg_order_reviews
        WHERE order_id IS NOT NULL AND review_score IS NOT NULL)
  GROUP BY order_id
),
item_totals AS (
  SELECT order_id, CAST(sum(price) AS DECIMAL(18,2)) AS total_order_value,
         CAST(sum(freight_value) AS DECIMAL(18,2)) AS total_freight, count(*) AS total_items
  FROM fact_order_items GROUP BY order_id
),
fact_orders AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
         CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
         t.total_order_value, t.total_freight, t.total_items,
         CAST(datediff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
         CAST(datediff('day', o.order_estimated_delivery_date, CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay,
         r.avg_review_score
  FROM current_orders o
  JOIN item_totals t ON o.order_id = t.order_id
  LEFT JOIN review_scores r ON o.order_id = r.order_id
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
),
delivered AS (
  SELECT * FROM fact_orders WHERE delivery_days IS NOT NULL AND delivery_delay IS NOT NULL
),
orders_by_state AS (
  SELECT f.*, c.customer_state FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
),
item_categories AS (
  SELECT i.*, coalesce(p.product_category_name, 'unknown') AS product_category_name
  FROM fact_order_items i LEFT JOIN dim_product p ON i.product_id = p.product_id
)
"""
