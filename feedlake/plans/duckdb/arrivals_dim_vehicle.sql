-- Distinct non-null vehicles.
SELECT DISTINCT vehicleId AS vehicle_id FROM arrivals_raw WHERE vehicleId IS NOT NULL
