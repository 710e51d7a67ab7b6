-- The lines of the legacy CSV files, each as a map from heading to cell.
WITH lines AS (
    SELECT arrival, data_type, unnest(range(len(texts))) AS line_no, unnest(texts) AS line
    FROM (SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS texts
          FROM landed_payload WHERE data_type LIKE 'legacy%')
), split AS (
    SELECT *, [nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')
               FOR c IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM lines
), named AS (
    SELECT l.arrival, l.line_no, l.data_type, map(h.cells, list_resize(l.cells, len(h.cells))) AS cell
    FROM split l JOIN split h ON h.arrival = l.arrival AND h.line_no = 0 AND l.line_no > 0
)
SELECT *, 'US:' || cell['ticker'] || ':equity' AS asset_id,
       try_cast(regexp_extract(cell['date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       try_cast(regexp_extract(cell['close'], '^[-+.\deE]+$') AS DOUBLE) AS close,
       try_cast(regexp_extract(cell['adjusted_close'], '^[-+.\deE]+$') AS DOUBLE) AS adjusted_close,
       try_cast(trunc(try_cast(regexp_extract(cell['volume'], '^[-+.\deE]+$') AS DOUBLE)) AS BIGINT) AS volume,
       try_cast(regexp_extract(cell['value'], '^[-+.\deE]+$') AS DOUBLE) AS value
FROM named
