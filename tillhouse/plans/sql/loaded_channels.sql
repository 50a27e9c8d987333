-- The channel dimension after a load. New ids are free, so they are null here.
-- uses: valid_sales
SELECT channel_name, channel_id, channel_id IS NULL AS is_new,
       (SELECT count(*) FROM valid_sales WHERE channel = channel_name) AS staged_rows
FROM (SELECT channel_name FROM dim_channel UNION SELECT channel FROM valid_sales
      UNION SELECT unnest(['online', 'store', 'mobile']))
LEFT JOIN dim_channel USING (channel_name)
