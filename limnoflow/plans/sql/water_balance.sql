WITH ${water_balance}
SELECT lake, date, inflow_cmd, outflow_cmd, withdrawal_cmd, netflow_cmd, netflow_acft FROM wb
