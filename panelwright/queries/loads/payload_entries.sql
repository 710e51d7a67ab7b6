-- One row per element of an array body, with its date if that is a real day.
-- uses: array_payloads
SELECT *, try_cast(regexp_extract(entry ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date
FROM (SELECT arrival, data_type, exchange_code, source_key,
             unnest(range(len(items)))::INT AS entry_no, unnest(items) AS entry
      FROM array_payloads)
