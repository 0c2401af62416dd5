-- Total bikes and docks per bike station and hour of day, over the refined
-- bike tables registered as views <feed>_<table>.
SELECT
    f.station_id,
    s.station_name,
    t.hour,
    COUNT(*) AS readings,
    CAST(SUM(f.bikes) AS BIGINT) AS total_bikes,
    CAST(SUM(f.total_docks) AS BIGINT) AS total_docks
FROM bikepoint_fact_bike AS f
JOIN bikepoint_dim_station AS s ON f.station_id = s.station_id
JOIN bikepoint_dim_time AS t ON f.time_id = t.time_id
GROUP BY f.station_id, s.station_name, t.hour
