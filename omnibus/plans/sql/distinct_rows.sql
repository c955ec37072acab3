-- Each distinct empty-trip row once.
SELECT DISTINCT * FROM empty_trips
