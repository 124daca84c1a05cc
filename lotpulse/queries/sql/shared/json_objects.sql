-- Each message with its payload as JSON, or null unless it is one UTF-8 JSON object.
SELECT * EXCLUDE (parsed), if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body
FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS parsed FROM sensor_messages)
