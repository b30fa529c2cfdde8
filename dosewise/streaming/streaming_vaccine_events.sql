-- Once the whole stream has arrived, the stored events equal the batch event log.
SELECT * FROM ({{vaccine_events}}) e
