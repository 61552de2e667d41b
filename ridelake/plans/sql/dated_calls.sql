-- uses: calls, service_dates
SELECT * FROM calls JOIN trips USING (trip_id) JOIN service_dates USING (service_id)
