-- The five daily reports over the stored requests, named service_requests.
-- Each statement runs by itself. All give the columns report, request_date, label, measure and value.

-- Requests in all, closed and open, on the seven newest dates that have any.
SELECT 'daily_metrics' AS report, request_date, CAST(NULL AS STRING) AS label,
       stack(3, 'total_requests', total, 'closed_requests', closed, 'open_requests', open) AS (measure, value)
FROM (
    SELECT request_date, count(*) AS total, count_if(status = 'Closed') AS closed, count_if(status <> 'Closed') AS open
    FROM service_requests
    GROUP BY request_date
    ORDER BY request_date DESC
    LIMIT 7
);

-- The ten most frequent complaint types of the newest date. A missing type counts as one.
SELECT 'top_complaints' AS report, request_date, complaint_type AS label, 'count' AS measure, count(*) AS value
FROM service_requests
WHERE request_date = (SELECT max(request_date) FROM service_requests)
GROUP BY request_date, complaint_type
ORDER BY value DESC, label NULLS FIRST
LIMIT 10;

-- The ten agencies with most requests on the newest date.
SELECT 'top_agencies' AS report, request_date, agency_name AS label, 'count' AS measure, count(*) AS value
FROM service_requests
WHERE request_date = (SELECT max(request_date) FROM service_requests) AND agency_name IS NOT NULL
GROUP BY request_date, agency_name
ORDER BY value DESC, label
LIMIT 10;

-- Requests per borough on each of the seven days up to the newest date.
SELECT 'borough_trends' AS report, request_date, borough AS label, 'count' AS measure, count(*) AS value
FROM service_requests
WHERE request_date > (SELECT max(request_date) FROM service_requests) - INTERVAL 7 DAYS AND borough IS NOT NULL
GROUP BY request_date, borough;

-- Requests per status on the same days. A missing status counts as one.
SELECT 'status_trends' AS report, request_date, status AS label, 'count' AS measure, count(*) AS value
FROM service_requests
WHERE request_date > (SELECT max(request_date) FROM service_requests) - INTERVAL 7 DAYS
GROUP BY request_date, status;
