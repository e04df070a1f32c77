WITH ${dense_flow}
SELECT lake, station, date, flow_cmd FROM dense
