SELECT fund_id, report_date, count(*) AS subclass_count, sum(net_assets) AS net_assets,
       sum(r.inflow) AS inflow, sum(r.outflow) AS outflow, sum(r.inflow - r.outflow) AS net_flow,
       try_cast(sum(holders) AS BIGINT) AS holders
FROM $stream_latest_reports r
GROUP BY fund_id, report_date
