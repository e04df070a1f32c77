WITH ${member_flows}, ${rated_stations}
SELECT nutrient, station, run_date, member, date, load FROM rated_loads
