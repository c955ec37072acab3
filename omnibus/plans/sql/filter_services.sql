-- Departure rows whose service does not contain lower-case 'nc'.
SELECT source_row, service FROM timetable_departures WHERE NOT contains(service, 'nc')
