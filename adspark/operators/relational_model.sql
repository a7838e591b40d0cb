-- The relational model stated in DuckDB SQL over the raw deliveries
-- (ad_event_log, user_profiles, campaign_catalog registered as views).
-- A list of common table expressions; statements prefix it with WITH.
ev AS (
  SELECT event_id, advertiser_name, campaign_name, campaign_start_date, campaign_end_date,
         regexp_replace(targeting_age, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS targeting_age,
         regexp_replace(targeting_interest, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS targeting_interest,
         regexp_replace(targeting_country, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS targeting_country,
         ad_slot_size, user_id, device, location, event_timestamp, bid_amount, ad_cost, was_clicked,
         CASE WHEN regexp_full_match(click_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(click_timestamp AS TIMESTAMP) END AS click_timestamp,
         ad_revenue, budget, remaining_budget, targeting_age AS raw_age, targeting_interest AS raw_interest,
         targeting_country AS raw_country, click_timestamp AS raw_click
  FROM ad_event_log
),
cat AS (
  SELECT *,
         TRY_CAST(regexp_extract(targeting_criteria, 'Age (\d+)-(\d+)', 1) AS INTEGER) AS age_min,
         TRY_CAST(regexp_extract(targeting_criteria, 'Age (\d+)-(\d+)', 2) AS INTEGER) AS age_max,
         CASE WHEN contains(targeting_criteria, 'USA') THEN 'USA'
              WHEN contains(targeting_criteria, 'UK') THEN 'UK'
              WHEN contains(targeting_criteria, 'Germany') THEN 'Germany'
              WHEN contains(targeting_criteria, 'India') THEN 'India'
              WHEN contains(targeting_criteria, 'Australia') THEN 'Australia' END AS country,
         list_filter(
           list_transform(string_split(coalesce(targeting_criteria, ''), ','),
                          lambda x: regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')),
           lambda x: x <> '' AND NOT list_contains(['USA', 'UK', 'Germany', 'India', 'Australia'], x)
                     AND NOT starts_with(x, 'Age')) AS interests
  FROM campaign_catalog
),
adv_names AS (
  SELECT advertiser_name FROM ad_event_log WHERE advertiser_name IS NOT NULL
  UNION SELECT advertiser_name FROM campaign_catalog WHERE advertiser_name IS NOT NULL
),
advertisers AS (
  SELECT CAST(row_number() OVER (ORDER BY length(advertiser_name), advertiser_name) AS INTEGER) AS advertiser_id,
         advertiser_name
  FROM adv_names
),
loc_names AS (
  SELECT location AS location_name FROM user_profiles WHERE location IS NOT NULL
  UNION SELECT location FROM ad_event_log WHERE location IS NOT NULL
),
locations AS (
  SELECT CAST(row_number() OVER (ORDER BY length(location_name), location_name) AS INTEGER) AS location_id,
         location_name
  FROM loc_names
),
profile_tokens AS (
  SELECT user_id, age, regexp_replace(tok, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS interest_name
  FROM (SELECT user_id, age, unnest(string_split(coalesce(interests, ''), ',')) AS tok FROM user_profiles)
),
int_names AS (
  SELECT interest_name FROM profile_tokens WHERE interest_name <> ''
  UNION SELECT unnest(interests) FROM cat
),
interests AS (
  SELECT CAST(row_number() OVER (ORDER BY length(interest_name), interest_name) AS INTEGER) AS interest_id,
         interest_name
  FROM int_names
),
campaign_rows AS (
  SELECT CAST(row_number() OVER (ORDER BY length(campaign_name) NULLS FIRST, campaign_name NULLS FIRST,
           advertiser_name NULLS FIRST, campaign_start_date NULLS FIRST, campaign_end_date NULLS FIRST,
           targeting_criteria NULLS FIRST, ad_slot_size NULLS FIRST, budget NULLS FIRST,
           remaining_budget NULLS FIRST) AS INTEGER) AS campaign_id, *
  FROM cat
),
campaigns AS (
  SELECT r.campaign_id, a.advertiser_id, r.campaign_name, r.campaign_start_date AS start_date,
         r.campaign_end_date AS end_date, r.budget, r.remaining_budget, r.age_min AS targeting_age_min,
         r.age_max AS targeting_age_max, l.location_id AS targeting_location_id, r.ad_slot_size
  FROM campaign_rows r
  LEFT JOIN advertisers a ON a.advertiser_name = r.advertiser_name
  LEFT JOIN locations l ON l.location_name = r.country
),
valid_profiles AS (
  SELECT * FROM user_profiles WHERE age IS NULL OR age BETWEEN 1 AND 119
),
users AS (
  SELECT v.user_id, v.age, CASE WHEN v.gender IN ('Male', 'Female', 'Non-Binary') THEN v.gender END AS gender,
         l.location_id, v.signup_date
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age NULLS FIRST, gender NULLS FIRST,
               location NULLS FIRST, interests NULLS FIRST, signup_date NULLS FIRST) AS rn
        FROM valid_profiles) v
  LEFT JOIN locations l ON l.location_name = v.location
  WHERE v.rn = 1
),
user_interests AS (
  SELECT DISTINCT t.user_id, i.interest_id
  FROM profile_tokens t JOIN interests i ON i.interest_name = t.interest_name
  WHERE (t.age IS NULL OR t.age BETWEEN 1 AND 119) AND t.user_id IN (SELECT user_id FROM users)
),
campaign_interests AS (
  SELECT DISTINCT r.campaign_id, i.interest_id
  FROM (SELECT campaign_id, unnest(interests) AS interest_name FROM campaign_rows) r
  JOIN interests i ON i.interest_name = r.interest_name
),
campaign_lookup AS (
  SELECT campaign_name, max(campaign_id) AS campaign_id FROM campaign_rows
  WHERE campaign_name IS NOT NULL GROUP BY campaign_name
),
prechecked AS (
  SELECT e.*, c.campaign_id,
         CASE WHEN c.campaign_id IS NULL THEN 'unknown_campaign'
              WHEN u.user_id IS NULL THEN 'unknown_user'
              WHEN e.event_timestamp IS NULL OR e.bid_amount < 0 OR e.ad_cost < 0 OR e.ad_revenue < 0
                THEN 'invalid_value' END AS reason0
  FROM ev e
  LEFT JOIN campaign_lookup c ON c.campaign_name = e.campaign_name
  LEFT JOIN (SELECT user_id FROM users) u ON u.user_id = e.user_id
),
classified AS (
  SELECT *,
         CASE WHEN reason0 IS NULL AND row_number() OVER (PARTITION BY event_id ORDER BY reason0 IS NOT NULL,
                event_timestamp NULLS FIRST, event_id NULLS FIRST, advertiser_name NULLS FIRST,
                campaign_name NULLS FIRST, campaign_start_date NULLS FIRST, campaign_end_date NULLS FIRST,
                raw_age NULLS FIRST, raw_interest NULLS FIRST, raw_country NULLS FIRST,
                ad_slot_size NULLS FIRST, user_id NULLS FIRST, device NULLS FIRST, location NULLS FIRST,
                event_timestamp NULLS FIRST, bid_amount NULLS FIRST, ad_cost NULLS FIRST, was_clicked NULLS FIRST,
                raw_click NULLS FIRST, ad_revenue NULLS FIRST, budget NULLS FIRST,
                remaining_budget NULLS FIRST) > 1
              THEN 'duplicate_event_id' ELSE reason0 END AS reason
  FROM prechecked
),
ad_events AS (
  SELECT event_id, campaign_id, user_id, device, event_timestamp AS event_time, bid_amount, ad_cost, ad_revenue,
         coalesce(lower(was_clicked) = 'true', false) AS was_clicked, click_timestamp AS click_time, location
  FROM classified WHERE reason IS NULL
),
rejected AS (
  SELECT event_id, campaign_name, user_id, reason FROM classified WHERE reason IS NOT NULL
)
